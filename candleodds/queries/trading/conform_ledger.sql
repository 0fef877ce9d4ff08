SELECT * REPLACE (
    coalesce(nullif(strategy_id, ''), 'unknown') AS strategy_id,
    coalesce(exit_reason, CASE WHEN pnl IS NOT NULL THEN 'resolved' END) AS exit_reason
)
FROM ${stored_trades}
