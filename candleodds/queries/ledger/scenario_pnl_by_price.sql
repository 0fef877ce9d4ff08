WITH anchored AS (
    SELECT *, yes_price AS x, if(isfinite(min_price), min_price, 0.04) AS origin, 0.05::DOUBLE AS width
    FROM ${scenario_trades}
)
SELECT scenario_id, strategy_id, bin, bin_lo, bin_hi, count(*) AS trades, avg((pnl > 0)::INT) AS win_rate,
    sum(pnl) AS total_pnl
FROM ${anchored_bins}
GROUP BY ALL
