-- The closed trades that name their strategy, summed per market, and whether all strategies traded that market.
SELECT strategy_id, market_id, count(*) AS trades, sum(pnl) AS pnl, round(sum(pnl), 9) AS result,
    min(opened_at) AS first_opened_at,
    count(resolved_yes) AS outcomes, count(*) FILTER (resolved_yes) AS yes_outcomes,
    count(*) OVER (PARTITION BY market_id) = count(DISTINCT strategy_id) OVER () AS is_shared
FROM ${stored_trades}
WHERE pnl IS NOT NULL AND strategy_id <> ''
GROUP BY strategy_id, market_id
