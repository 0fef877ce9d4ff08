SELECT series, count(*) AS total_rows, count(DISTINCT market_id) AS markets, min(datetime) AS first_at,
    max(datetime) AS last_at,
    (epoch_us(last_at) - epoch_us(first_at)) / 1e6 AS duration_seconds
FROM tick_archive
GROUP BY series
