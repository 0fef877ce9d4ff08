WITH resolved AS ${resolved_trades}, segments AS (
    SELECT DISTINCT strategy_id, unnest(['all', 'any_prob', 'low_prob', 'high_prob']) AS segment FROM resolved
)
SELECT s.strategy_id, segment, count(trade_id) AS trades, avg(resolved_yes::INT) AS yes_rate,
    coalesce(sum(pnl), 0) AS total_pnl,
    100 * total_pnl / nullif(trades, 0) AS roi, avg(edge) AS avg_edge, avg(predicted_prob) AS avg_predicted_prob
FROM segments s LEFT JOIN resolved r ON r.strategy_id = s.strategy_id AND CASE segment
    WHEN 'all' THEN true
    WHEN 'any_prob' THEN edge >= 0.02
    WHEN 'low_prob' THEN edge >= 0.02 AND predicted_prob < 0.7
    ELSE edge >= 0.02 AND predicted_prob >= 0.7
END
GROUP BY s.strategy_id, segment
