-- Per strategy: totals over the rows of "chosen", and the spread of their P&L per market.
SELECT * FROM (
    SELECT strategy_id, count(*) AS trades, avg((pnl > 0)::INT) AS win_rate, sum(pnl) AS total_pnl,
        100 * avg(pnl) AS roi,
        sum(0.02 / nullif(yes_price, 0)) FILTER (pnl > 0) AS est_fees
    FROM chosen
    GROUP BY strategy_id
) JOIN (
    SELECT strategy_id, count(*) AS candles, count(*) FILTER (pnl > 0) AS profitable_candles,
        avg((pnl > 0)::INT) AS profitable_share,
        avg(pnl) AS mean_candle_pnl, median(pnl) AS median_candle_pnl, min(pnl) AS worst_candle_pnl,
        max(pnl) AS best_candle_pnl,
        avg(trades) AS trades_per_candle
    FROM (SELECT strategy_id, market_id, count(*) AS trades, round(sum(pnl), 9) AS pnl FROM chosen GROUP BY ALL)
    GROUP BY strategy_id
) USING (strategy_id)
