WITH candles AS ${named_candles}, markets AS (
    SELECT market_id, sum(result) AS together, unnest(['votes', 'outcome']) AS breakdown, unnest([
        count(*) FILTER (result > 0)::VARCHAR,
        CASE WHEN bool_and(result > 0) THEN 'all_profit' WHEN bool_and(result < 0) THEN 'all_lose' ELSE 'mixed' END
    ]) AS bucket
    FROM candles
    WHERE is_shared
    GROUP BY market_id
), buckets AS (
    SELECT 'votes' AS breakdown, unnest(generate_series(0, count(DISTINCT strategy_id)))::VARCHAR AS bucket FROM candles
    UNION ALL
    SELECT 'outcome', unnest(['all_profit', 'all_lose', 'mixed'])
)
SELECT breakdown, bucket, count(market_id) AS candles, coalesce(sum(together), 0) AS total_pnl
FROM buckets LEFT JOIN markets USING (breakdown, bucket)
GROUP BY ALL
