-- Each resolved market with its opens, verdicts and indicators.
WITH all_bars AS ${upsert_bar_history},
primary_bars AS (SELECT * FROM all_bars WHERE venue = 'binance'),
markets AS (
    SELECT m.series, m.candle_ts, m.market_id,
        max(b.open) FILTER (venue = 'binance') AS open_btc_binance,
        max(b.open) FILTER (venue = 'coinbase') AS open_btc_coinbase,
        max(b.open) FILTER (venue = 'kraken') AS open_btc_kraken,
        m.resolved_yes_gamma, m.resolved_yes_binance
    FROM ${resolve_markets} m LEFT JOIN all_bars b ON b.series = m.series AND b.open_time = to_timestamp(m.candle_ts)
    GROUP BY ALL
),
opens AS (SELECT series, to_timestamp(candle_ts) AS open_time, open_btc_binance AS open FROM markets)
SELECT m.*, i.* EXCLUDE (series, open_time, open)
FROM markets m JOIN ${indicators_at_opens} i ON i.series = m.series AND i.open_time = to_timestamp(m.candle_ts)
