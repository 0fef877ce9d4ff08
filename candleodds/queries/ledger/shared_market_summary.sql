SELECT strategy_id, count(*) AS markets, sum(trades)::BIGINT AS trades, sum(pnl) AS total_pnl,
    sum(yes_outcomes) / nullif(sum(outcomes), 0) AS yes_rate, avg(result) AS candle_mean,
    stddev_samp(result) AS candle_std,
    min(result) AS candle_min, quantile_cont(result, 0.25) AS candle_q25, median(result) AS candle_median,
    quantile_cont(result, 0.75) AS candle_q75, max(result) AS candle_max
FROM ${named_candles}
WHERE is_shared
GROUP BY strategy_id
