WITH resolved AS (SELECT *, count(*) OVER (PARTITION BY strategy_id) AS all_trades FROM ${resolved_trades})
SELECT strategy_id, side, count(*) AS trades, count(*) / max(all_trades) AS trade_share,
    count(DISTINCT market_id) AS markets,
    avg(won::INT) AS win_rate, coalesce(sum(pnl), 0) AS total_pnl, 100 * total_pnl / trades AS roi,
    avg(edge) AS avg_edge, avg(predicted_prob) AS avg_predicted_prob
FROM (SELECT * FROM resolved WHERE side IN ('YES', 'NO') UNION ALL SELECT * REPLACE ('ALL' AS side) FROM resolved)
GROUP BY strategy_id, side
