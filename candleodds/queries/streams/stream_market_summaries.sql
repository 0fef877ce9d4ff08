SELECT market_id, strategy_id, min(opened_at) AS opened_at, max(resolved_yes) AS resolved_yes, count(*) AS trades,
    count(*) FILTER (pnl > 0) AS wins, count(*) FILTER (exit_reason = 'stop_loss') AS stopped,
    sum(pnl) AS total_pnl, 100 * sum(pnl) / count(*) AS roi
FROM ${stream_positions}
JOIN (SELECT trade_id, opened_at, coalesce(nullif(strategy_id, ''), 'unknown') AS strategy_id FROM trade_ledger)
    USING (trade_id)
WHERE pnl IS NOT NULL
GROUP BY market_id, strategy_id
