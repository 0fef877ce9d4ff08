WITH ranged AS (
    SELECT *, edge AS x, min(edge) OVER own AS lo, max(edge) OVER own AS hi, 8 AS bins
    FROM ${resolved_trades}
    WINDOW own AS (PARTITION BY strategy_id)
)
SELECT strategy_id, (floor(time_remaining / 30) * 30)::INT AS time_lo, bin AS edge_bin, bin_lo AS edge_bin_lo,
    bin_hi AS edge_bin_hi,
    count(*) AS trades, avg(won::INT) AS win_rate
FROM ${equal_width_bins}
WHERE time_remaining IS NOT NULL
GROUP BY ALL
