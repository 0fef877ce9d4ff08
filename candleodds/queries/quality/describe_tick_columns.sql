WITH prices AS (
    UNPIVOT ${archived_ticks} ON yes_price, no_price, btc_binance, btc_coinbase,
    btc_kraken INTO NAME column_name VALUE price
)
SELECT column_name, count(price) AS n, avg(price) AS mean_value, stddev_samp(price) AS std_value,
    min(price) AS min_value,
    quantile_cont(price, 0.25) AS q25, quantile_cont(price, 0.5) AS q50, quantile_cont(price, 0.75) AS q75,
    max(price) AS max_value
FROM (SELECT unnest(['yes_price', 'no_price', 'btc_binance', 'btc_coinbase', 'btc_kraken']) AS column_name)
LEFT JOIN prices USING (column_name)
GROUP BY column_name
