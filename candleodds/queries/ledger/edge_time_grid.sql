SELECT strategy_id, lo::INT AS time_lo, count(*) AS trades,
    avg(pnl) FILTER (edge <= 0.03) AS edge_01,
    avg(pnl) FILTER (edge > 0.03 AND edge <= 0.05) AS edge_03,
    avg(pnl) FILTER (edge > 0.05 AND edge <= 0.07) AS edge_05,
    avg(pnl) FILTER (edge > 0.07 AND edge <= 0.09) AS edge_07,
    avg(pnl) FILTER (edge > 0.09 AND edge <= 0.11) AS edge_09,
    avg(pnl) FILTER (edge > 0.11 AND edge <= 0.13) AS edge_11,
    avg(pnl) FILTER (edge > 0.13) AS edge_13
FROM ${closed_trades} JOIN range(100, 280, 30) bins(lo) ON time_remaining > lo AND time_remaining <= lo + 30
WHERE edge > 0.01 AND edge <= 0.15
GROUP BY ALL
