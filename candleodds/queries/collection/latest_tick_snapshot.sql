SELECT series, * EXCLUDE (series, btc_usd, resolved_yes_gamma, resolved_yes_binance)
FROM ${archived_ticks}
QUALIFY row_number() OVER (PARTITION BY series ORDER BY datetime DESC, seq DESC) = 1
