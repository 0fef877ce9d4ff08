SELECT strategy_id, market_id, count(*) AS trades,
    count(*) FILTER (side = 'YES') AS yes_trades, count(*) FILTER (side = 'NO') AS no_trades,
    round(sum(pnl), 9) AS total_pnl,
    arg_min(t.resolved_yes, (opened_at, trade_id)) AS resolved_yes,
    count(*) FILTER (side = 'YES' AND t.resolved_yes OR side = 'NO' AND NOT t.resolved_yes)
        / nullif(count(t.resolved_yes), 0) AS side_win_rate,
    avg(edge) AS avg_edge, avg(yes_price) AS avg_yes_price, avg(time_remaining) AS avg_time_remaining,
    min(opened_at) AS first_opened_at, row_number() OVER so_far - 1 AS candle_index,
    round(sum(sum(pnl)) OVER so_far, 9) AS running_pnl
FROM ${closed_trades} t
GROUP BY strategy_id, market_id
WINDOW so_far AS (PARTITION BY strategy_id ORDER BY min(opened_at), market_id)
