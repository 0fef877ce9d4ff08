WITH anchored AS (
    SELECT *, edge AS x, if(isfinite(min_edge), min_edge, 0) AS origin, 0.01::DOUBLE AS width
    FROM ${scenario_trades}
)
SELECT scenario_id, strategy_id, bin, bin_lo, bin_hi, count(*) AS trades, avg((pnl > 0)::INT) AS win_rate,
    sum(pnl) AS total_pnl
FROM ${anchored_bins}
GROUP BY ALL
