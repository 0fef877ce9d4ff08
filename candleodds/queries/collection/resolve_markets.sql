WITH yes_prices AS (
    SELECT * FROM ${response_outcomes}
    WHERE label IN ('yes', 'up') AND received_at BETWEEN to_timestamp(candle_ts + 300) AND to_timestamp(candle_ts + 590)
    QUALIFY row_number() OVER (PARTITION BY seq ORDER BY place) = 1
), official AS (
    SELECT series, candle_ts, price >= 0.99 AS verdict, received_at FROM yes_prices
    WHERE isfinite(price) AND (price >= 0.99 OR price <= 0.01)
    QUALIFY row_number() OVER (PARTITION BY series, candle_ts ORDER BY received_at, seq) = 1
)
SELECT m.series, m.candle_ts, m.market_id, o.verdict AS resolved_yes_gamma, b.close > b.open AS resolved_yes_binance,
    coalesce(o.verdict, b.close > b.open) AS resolved_yes,
    coalesce(o.received_at, to_timestamp(m.candle_ts + 590)) AS resolved_at
FROM ${market_catalog} m
LEFT JOIN official o ON o.series = m.series AND o.candle_ts = m.candle_ts
LEFT JOIN ${upsert_bar_history} b ON b.series = m.series AND b.venue = 'binance' AND b.open_time = m.candle_start
WHERE o.verdict IS NOT NULL OR b.open IS NOT NULL
