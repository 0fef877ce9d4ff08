WITH results AS (
    SELECT market_id, coalesce(nullif(strategy_id, ''), 'unknown') AS strategy_id, s.resolved_yes, s.resolved_at,
        count(*) AS trades, count(*) FILTER (pnl > 0) AS wins, coalesce(sum(pnl), 0) AS pnl
    FROM ${settle_trades} JOIN ${resolution_signals} s USING (market_id)
    GROUP BY ALL
)
SELECT * EXCLUDE (pnl), round(pnl, 9) AS total_pnl, (sum(trades) OVER so_far)::BIGINT AS overall_trades,
    (sum(wins) OVER so_far)::BIGINT AS overall_wins, round(sum(pnl) OVER so_far, 9) AS overall_pnl,
    100 * overall_pnl / overall_trades AS overall_roi
FROM results
WINDOW so_far AS (ORDER BY resolved_at, market_id)
