SELECT if(grouping(t.market_id) = 1, 'overall', 'market') AS scope,
    coalesce(t.market_id, 'ALL') AS market_id, coalesce(t.strategy_id, 'ALL') AS strategy_id,
    if(grouping(t.market_id) = 1, NULL, arg_min(resolved_yes, (opened_at, trade_id))) AS resolved_yes,
    count(*) AS trades, count(*) FILTER (pnl > 0) AS wins, count(*) FILTER (exit_reason = 'stop_loss') AS stopped,
    round(sum(pnl), 9) AS total_pnl, 100 * total_pnl / trades AS roi
FROM ${closed_trades} t
GROUP BY GROUPING SETS ((t.market_id, t.strategy_id), ())
HAVING count(*) > 0
