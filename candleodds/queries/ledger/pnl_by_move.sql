WITH ranged AS (
    SELECT *, pct_change_binance AS x, min(x) OVER own AS lo, max(x) OVER own AS hi, 20 AS bins
    FROM ${resolved_trades}
    WINDOW own AS (PARTITION BY strategy_id)
)
SELECT strategy_id, side, bin, bin_lo, bin_hi, count(*) AS trades, avg(won::INT) AS win_rate,
    coalesce(sum(pnl), 0) AS total_pnl
FROM ${equal_width_bins}
WHERE side IN ('YES', 'NO')
GROUP BY ALL
