WITH ranged AS (
    SELECT *, edge AS x, min(edge) OVER own AS lo, max(edge) OVER own AS hi, 15 AS bins
    FROM ${resolved_trades}
    WHERE side IN ('YES', 'NO')
    WINDOW own AS (PARTITION BY strategy_id, side)
)
SELECT strategy_id, side, bin, bin_lo, bin_hi, count(*) AS trades, avg(edge) AS avg_edge, avg(won::INT) AS win_rate,
    coalesce(sum(pnl), 0) AS total_pnl
FROM ${equal_width_bins}
GROUP BY ALL
