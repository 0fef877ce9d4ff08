WITH ticks AS (
    SELECT *, time_left // 10 * 10 AS time_bucket, round(yes_price + no_price - 1, 9) AS spread
    FROM ${ticks_with_moves}
    WHERE complete AND time_left < 300
)
SELECT time_bucket, metric, count(*) AS n, avg(x) AS mean_value, stddev_samp(x) AS std_value, median(x) AS median_value,
    min(x) AS min_value, max(x) AS max_value
FROM (UNPIVOT ticks ON pct_change_binance, yes_price, no_price, spread INTO NAME metric VALUE x)
GROUP BY ALL
