SELECT strategy_id, lo::INT AS bin_lo, lo::INT + 15 AS bin_hi, count(*) AS trades, avg((pnl > 0)::INT) AS win_rate,
    sum(pnl) AS total_pnl
FROM ${closed_trades} JOIN range(15, 285, 15) bins(lo) ON time_remaining > lo AND time_remaining <= lo + 15
GROUP BY ALL
