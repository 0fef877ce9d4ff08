WITH ticks AS (
    SELECT market_id, yes_price,
        floor((btc_binance - open_btc_binance) / nullif(open_btc_binance, 0) / 1e-3)::BIGINT AS bucket
    FROM ${archived_ticks}
    WHERE yes_price + no_price + bucket IS NOT NULL
)
SELECT bucket, (bucket + 5e-1) * 1e-3 AS bucket_mid, count(*) AS n, avg(yes_price) AS mean_yes_price,
    avg(resolved_yes) AS yes_rate, yes_rate - mean_yes_price AS mispricing
FROM ticks JOIN ${label_markets} USING (market_id)
GROUP BY bucket
HAVING n >= 30
