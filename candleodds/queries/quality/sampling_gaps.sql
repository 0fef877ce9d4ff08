WITH gaps AS (
    SELECT market_id, datetime,
        (epoch_us(datetime) - lag(epoch_us(datetime)) OVER (PARTITION BY market_id ORDER BY datetime, seq)) / 1e6 AS gap
    FROM tick_archive
)
SELECT market_id, count(*) AS ticks, count(*) FILTER (gap = 0) AS repeated_ticks, count(*) FILTER (gap > 5) AS outages,
    coalesce(sum(gap) FILTER (gap > 5), 0) AS outage_seconds, max(gap) AS longest_gap,
    max(datetime) FILTER (gap > 5) AS last_resumed_at
FROM gaps GROUP BY market_id
