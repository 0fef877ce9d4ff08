WITH resolved AS ${resolved_trades}
SELECT s.strategy_id, step, step / 20 AS threshold, count(trade_id) AS trades, avg(resolved_yes::INT) AS yes_rate,
    coalesce(sum(pnl), 0) AS total_pnl, 100 * total_pnl / nullif(trades, 0) AS roi
FROM (SELECT DISTINCT strategy_id, unnest(range(19))::INT AS step FROM resolved) s
LEFT JOIN resolved r ON r.strategy_id = s.strategy_id AND edge >= 0.02 AND predicted_prob >= step / 20
GROUP BY s.strategy_id, step
