WITH candles AS ${named_candles}
SELECT a.strategy_id AS strategy_a, b.strategy_id AS strategy_b, count(*) AS shared_candles,
    count(*) FILTER (a.result > 0 AND b.result > 0) AS both_profit,
    count(*) FILTER (a.result < 0 AND b.result < 0) AS both_lose,
    both_profit / shared_candles AS both_profit_share, both_lose / shared_candles AS both_lose_share,
    count(*) FILTER (a.result > b.result) AS a_better, count(*) FILTER (b.result > a.result) AS b_better,
    if(isnan(corr(a.result, b.result)), NULL, corr(a.result, b.result)) AS correlation
FROM candles a JOIN candles b ON a.market_id = b.market_id AND a.strategy_id < b.strategy_id
GROUP BY strategy_a, strategy_b
