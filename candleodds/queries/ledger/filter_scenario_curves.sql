SELECT scenario_id, strategy_id, market_id, count(*) AS trades, round(sum(pnl), 9) AS candle_pnl,
    min(opened_at) AS first_opened_at, row_number() OVER so_far - 1 AS candle_index,
    round(sum(sum(pnl)) OVER so_far, 9) AS running_pnl
FROM ${scenario_trades}
GROUP BY scenario_id, strategy_id, market_id
WINDOW so_far AS (PARTITION BY scenario_id, strategy_id ORDER BY min(opened_at), market_id)
