SELECT strategy_id, count(*) AS candles, avg(x) AS mean_trades, avg(y) AS mean_pnl,
    covar_pop(x, y) / nullif(var_pop(x), 0) AS slope, mean_pnl - slope * mean_trades AS intercept
FROM (SELECT strategy_id, market_id, count(*) AS x, sum(pnl) AS y FROM ${closed_trades} GROUP BY ALL)
GROUP BY strategy_id
