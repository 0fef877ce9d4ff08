-- Every sampled tick with its market's opens and indicators, whether that market has a verdict or not.
WITH all_bars AS MATERIALIZED ${upsert_bar_history},
primary_bars AS (SELECT * FROM all_bars WHERE venue = 'binance'),
listed AS MATERIALIZED (
    SELECT m.series, m.candle_ts,
        max(b.open) FILTER (venue = 'binance') AS open_btc_binance,
        max(b.open) FILTER (venue = 'coinbase') AS open_btc_coinbase,
        max(b.open) FILTER (venue = 'kraken') AS open_btc_kraken
    FROM ${market_catalog} m LEFT JOIN all_bars b ON b.series = m.series AND b.open_time = m.candle_start
    GROUP BY ALL
),
opens AS (SELECT series, to_timestamp(candle_ts) AS open_time, open_btc_binance AS open FROM listed),
described AS (
    SELECT m.*, r.resolved_yes_gamma, r.resolved_yes_binance, i.* EXCLUDE (series, open_time, open), r.resolved_at
    FROM listed m JOIN ${indicators_at_opens} i ON i.series = m.series AND i.open_time = to_timestamp(m.candle_ts)
    LEFT JOIN ${resolve_markets} r ON r.series = m.series AND r.candle_ts = m.candle_ts
)
SELECT * FROM ${sample_ticks} JOIN described USING (series, candle_ts)
