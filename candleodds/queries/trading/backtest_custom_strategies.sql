WITH ticks AS ${serving_features}, scored AS (
    SELECT *, unnest(['a', 'b', 'c', 'd']) AS strategy_id, unnest([
        0.53 + 200 * pct_change_binance, 0.50 + 250 * pct_change_binance,
        0.52 + 300 * pct_change_coinbase, 0.55 + 150 * pct_change_kraken
    ]) AS p
    FROM ticks
), entries AS (
    SELECT * FROM scored
    WHERE least(0.99, greatest(0.01, p)) - yes_price BETWEEN 0.01 AND 0.20
        AND time_remaining BETWEEN 15 AND 285 AND yes_price > 0.04 AND yes_price < 0.97
), stops AS (
    SELECT e.strategy_id, e.seq, arg_min(t.yes_price, (t.datetime, t.seq)) AS exit_price
    FROM entries e JOIN ticks t USING (market_id)
    WHERE strategy_id = 'd' AND (t.datetime, t.seq) > (e.datetime, e.seq) AND t.yes_price <= e.yes_price - 0.15
    GROUP BY ALL
), trades AS (
    SELECT strategy_id, market_id, exit_price, CASE WHEN exit_price IS NOT NULL THEN exit_price / yes_price - 1
        WHEN resolved_yes THEN 1 / yes_price * 0.98 - 1 WHEN NOT resolved_yes THEN -1 END AS pnl
    FROM entries LEFT JOIN stops USING (strategy_id, seq) LEFT JOIN ${resolution_signals} USING (market_id)
)
SELECT strategy_id, market_id, count(*) AS trades, count(exit_price) AS stopped, count(*) - count(pnl) AS still_open,
    count(*) FILTER (pnl > 0) AS wins, round(coalesce(sum(pnl), 0), 9) AS total_pnl
FROM trades
GROUP BY ALL
