WITH candles AS (SELECT * FROM ${named_candles} WHERE is_shared)
SELECT a.strategy_id AS strategy_a, b.strategy_id AS strategy_b, count(*) AS markets,
    if(isnan(corr(a.result, b.result)), NULL, corr(a.result, b.result)) AS correlation
FROM candles a JOIN candles b USING (market_id)
GROUP BY ALL
