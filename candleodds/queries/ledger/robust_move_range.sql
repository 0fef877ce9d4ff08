SELECT count(pct_change_binance) AS n, quantile_cont(pct_change_binance, 0.01) AS p01,
    quantile_cont(pct_change_binance, 0.99) AS p99,
    floor(p01 * 1000) / 1000 AS range_lo, ceil(p99 * 1000) / 1000 AS range_hi
FROM ${closed_trades}
