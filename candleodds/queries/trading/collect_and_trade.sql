-- The backtest, with the collector's ticks and signals standing in for the stored ones.
WITH tick_archive AS MATERIALIZED (
    SELECT *, row_number() OVER (ORDER BY series, candle_ts, datetime) AS seq, NULL::DOUBLE AS btc_usd
    FROM ${described_ticks}
),
resolution_files AS MATERIALIZED (
    SELECT row_number() OVER (ORDER BY series, candle_ts) AS seq, 'signal.json' AS file_name, resolved_at,
        json_object('market_id', market_id, 'resolved_yes_gamma', resolved_yes)::VARCHAR AS body
    FROM ${resolve_markets}
)
SELECT strategy_id, series, candle_ts, opened_at,
    concat_ws(':', strategy_id, epoch_us(opened_at), candle_ts, md5(series)) AS trade_id,
    trades.* EXCLUDE (strategy_id, seq, trade_id, opened_at)
FROM ${backtest_strategies} trades JOIN (SELECT seq, series, candle_ts FROM tick_archive) USING (seq)
