SELECT strategy_id, market_id, count(*) AS open_trades, list(trade_id ORDER BY opened_at, trade_id) AS trade_ids,
    coalesce(sum(stake), 0) AS total_stake, min(opened_at) AS first_opened_at,
    market_id IN (SELECT market_id FROM ${resolution_signals}) AS signal_waiting
FROM ${conform_ledger}
WHERE exit_reason IS NULL
GROUP BY strategy_id, market_id
