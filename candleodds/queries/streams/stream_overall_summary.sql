SELECT if(grouping(t.strategy_id) = 1, 'overall', 'strategy') AS scope, coalesce(t.strategy_id, 'ALL') AS strategy_id,
    count(*) AS trades, count(*) FILTER (pnl > 0) AS wins, count(*) FILTER (exit_reason = 'stop_loss') AS stopped,
    sum(pnl) AS total_pnl, 100 * avg(pnl) AS roi
FROM ${closed_trades} t
GROUP BY ROLLUP (t.strategy_id)
HAVING count(*) > 0
