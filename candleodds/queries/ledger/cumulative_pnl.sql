SELECT trade_id, strategy_id, side, opened_at, row_number() OVER so_far - 1 AS trade_index, pnl,
    round(sum(pnl) OVER so_far, 9) AS running_pnl,
    round(sum(pnl) OVER (PARTITION BY strategy_id, side ORDER BY opened_at, trade_id), 9) AS side_running_pnl
FROM ${closed_trades}
WINDOW so_far AS (PARTITION BY strategy_id ORDER BY opened_at, trade_id)
