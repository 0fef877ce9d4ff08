WITH closed AS ${closed_trades}
SELECT strategy_id, count(*) AS trades, count(DISTINCT market_id) AS markets,
    count(*) FILTER (pnl > 0) AS wins, wins / trades AS win_rate, sum(pnl) AS total_pnl, 100 * avg(pnl) AS roi,
    avg(edge) AS avg_edge, avg(yes_price) AS avg_yes_price, avg(predicted_prob) AS avg_predicted_prob,
    min(opened_at) AS first_opened_at, max(opened_at) AS last_opened_at
FROM closed
WHERE (opened_at < (SELECT min(opened_at) FROM closed WHERE strategy_id = 'logit_base')) IS NOT TRUE
GROUP BY strategy_id
