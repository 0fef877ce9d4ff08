WITH ticks AS (
    SELECT yes_price,
        row_number() OVER (PARTITION BY market_id, epoch_us(datetime) // 300000000 ORDER BY datetime, seq) - 1
            AS tick_position
    FROM ${archived_ticks}
)
SELECT tick_position, count(*) AS ticks, count(*) - count(yes_price) AS null_ticks,
    100 * null_ticks / count(*) AS pct_null
FROM ticks
GROUP BY tick_position
