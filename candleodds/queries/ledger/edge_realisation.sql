WITH ranged AS (
    SELECT *, edge AS x, min(edge) OVER own AS lo, max(edge) OVER own AS hi, 12 AS bins
    FROM ${resolved_trades}
    WINDOW own AS (PARTITION BY strategy_id)
)
SELECT strategy_id, bin, bin_lo, bin_hi, count(pnl) AS trades, avg(edge) AS avg_edge, avg(pnl) AS avg_pnl
FROM ${equal_width_bins}
GROUP BY ALL
HAVING count(pnl) > 0
