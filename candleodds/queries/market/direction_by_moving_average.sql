SELECT series, average, open_side, count(*) AS n,
    count(*) FILTER (direction = 'green') AS green, count(*) FILTER (direction = 'red') AS red,
    100 * green / n AS green_pct, 100 * red / n AS red_pct,
    avg(return_pct) AS mean_return, median(return_pct) AS median_return, stddev_samp(return_pct) AS std_return
FROM ${bars_by_open_side}
GROUP BY series, average, open_side
