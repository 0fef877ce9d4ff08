SELECT strategy_id, bin, bin_lo, bin_hi, count(*) AS trades, avg((pnl > 0)::INT) AS win_rate, sum(pnl) AS total_pnl
FROM ${closed_trades} JOIN ${price_bins} ON yes_price > bin_lo AND yes_price <= bin_hi
GROUP BY ALL
