SELECT strategy_id, count(*) AS trades, count(DISTINCT market_id) AS markets,
    count(*) FILTER (side = 'YES') AS yes_trades, count(*) FILTER (side = 'NO') AS no_trades,
    count(*) FILTER (pnl > 0) AS wins, wins / trades AS win_rate, sum(pnl) AS total_pnl, 100 * avg(pnl) AS roi,
    avg(edge) AS avg_edge, avg(yes_price) AS avg_yes_price, avg(predicted_prob) AS avg_predicted_prob
FROM ${closed_trades}
GROUP BY strategy_id
