WITH resolved AS ${resolved_trades}, sweep AS (
    SELECT s.strategy_id, step, step / 100 AS threshold, count(trade_id) AS trades, avg(resolved_yes::INT) AS yes_rate,
        coalesce(sum(pnl), 0) AS total_pnl, 100 * total_pnl / nullif(trades, 0) AS roi
    FROM (SELECT DISTINCT strategy_id, unnest(range(30))::INT AS step FROM resolved) s
    LEFT JOIN resolved r ON r.strategy_id = s.strategy_id AND edge >= step / 100
    GROUP BY s.strategy_id, step
)
SELECT * EXCLUDE (place), CASE WHEN place <= 5 THEN place::INT END AS best_rank
FROM (SELECT *, row_number() OVER (PARTITION BY strategy_id ORDER BY round(total_pnl, 6) DESC, step) AS place
    FROM sweep)
