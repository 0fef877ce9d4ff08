SELECT strategy_id, bin, bin_lo, bin_hi, count(*) AS trades, avg(predicted_prob) AS mean_prob,
    avg(resolved_yes::INT) AS yes_rate
FROM ${resolved_trades} JOIN ${price_bins} ON predicted_prob > bin_lo AND predicted_prob <= bin_hi
GROUP BY ALL
