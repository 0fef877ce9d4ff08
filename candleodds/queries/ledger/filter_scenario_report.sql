WITH passing AS (
    SELECT scenario_id, strategy_id, market_id, count(*) AS n, count(*) FILTER (pnl > 0) AS wins, sum(pnl) AS pnl
    FROM ${scenario_trades}
    GROUP BY ALL
)
SELECT scenario_id, strategy_id, coalesce(sum(n), 0)::BIGINT AS trades, count(market_id) AS candles,
    sum(wins) / sum(n) AS win_rate,
    coalesce(sum(pnl), 0) AS total_pnl, 100 * sum(pnl) / sum(n) AS roi, avg(pnl) AS mean_candle_pnl,
    median(pnl) AS median_candle_pnl
FROM (SELECT DISTINCT scenario_id, strategy_id FROM filter_scenarios, ${closed_trades})
    LEFT JOIN passing USING (scenario_id, strategy_id)
GROUP BY ALL
