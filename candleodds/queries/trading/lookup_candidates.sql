-- The quoted ticks that the standard entry rules allow at some edge, with their cell and market outcome.
SELECT seq, market_id, datetime, yes_price, time_remaining // 30 * 30 AS time_bucket,
    round_even(pct_change_binance / 1e-3, 0)::BIGINT AS pct_index,
    l.resolved_yes IS NOT DISTINCT FROM 1 AS resolved_yes,
    if(l.resolved_yes = 1, 1 / yes_price * 0.98 - 1, -1) AS pnl
FROM ${serving_features} JOIN ${label_markets} l USING (market_id)
WHERE time_remaining BETWEEN 100 AND 285 AND yes_price >= 0.40 AND yes_price < 0.97 AND pct_change_binance <> 0
