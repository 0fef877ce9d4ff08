WITH trades AS (
    SELECT t.*, s.resolved_yes AS outcome, s.resolved_at AS signalled_at,
        t.exit_reason IS NULL AND t.pnl IS NULL AND t.side IS NOT NULL AND outcome IS NOT NULL AS settled_now
    FROM ${stored_trades} t LEFT JOIN ${resolution_signals} s USING (market_id)
)
SELECT trade_id, market_id, strategy_id, side,
    if(settled_now, outcome, resolved_yes) AS resolved_yes, if(settled_now, signalled_at, resolved_at) AS resolved_at,
    CASE WHEN NOT settled_now THEN pnl
        WHEN side = 'YES' AND outcome THEN stake * (1 / nullif(yes_price, 0)) * 0.98 - stake
        WHEN side = 'NO' AND NOT outcome THEN stake * (1 / nullif(no_price, 0)) * 0.98 - stake
        ELSE -stake END AS pnl,
    if(settled_now, 'resolved', exit_reason) AS exit_reason, exit_price, settled_now, outcome IS NOT NULL AS archived
FROM trades
