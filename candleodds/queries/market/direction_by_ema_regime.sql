WITH bars AS (
    SELECT *, open - ema9 > 1e-10 * open AS above_ema9, open - ema20 > 1e-10 * open AS above_ema20,
        open - ema34 > 1e-10 * open AS above_ema34
    FROM ${bars_with_previous_averages}
), regimes AS (
    SELECT series, code & 1 > 0 AS above_ema9, code & 2 > 0 AS above_ema20, code & 4 > 0 AS above_ema34
    FROM (SELECT DISTINCT series, unnest(range(8)) AS code FROM bars)
)
SELECT series, above_ema9, above_ema20, above_ema34, count(direction) AS n,
    count(*) FILTER (direction = 'green') AS green, count(*) FILTER (direction = 'red') AS red,
    if(n = 0, 0, 100 * green / n) AS green_pct, if(n = 0, 0, 100 * red / n) AS red_pct,
    coalesce(avg(return_pct), 0) AS mean_return
FROM regimes LEFT JOIN (FROM bars WHERE open <> 0) USING (series, above_ema9, above_ema20, above_ema34)
GROUP BY series, above_ema9, above_ema20, above_ema34
