WITH stops AS (
    SELECT s.* FROM ${apply_stop_loss} s LEFT JOIN ${resolution_signals} r USING (market_id)
    WHERE s.resolved_at <= coalesce(r.resolved_at, s.resolved_at)
)
SELECT trade_id, market_id, NULL::BOOLEAN AS resolved_yes, resolved_at, pnl, exit_reason, exit_price FROM stops
UNION ALL
SELECT trade_id, market_id, if(settled_now, resolved_yes, NULL), if(settled_now, resolved_at, NULL), pnl, exit_reason,
    if(settled_now, exit_price, NULL)
FROM ${settle_trades} ANTI JOIN stops USING (trade_id)
WHERE settled_now OR (exit_reason IS NULL AND pnl IS NULL)
