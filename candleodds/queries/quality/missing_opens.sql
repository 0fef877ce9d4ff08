WITH candles AS (
    SELECT DISTINCT series, unnest(['binance', 'coinbase', 'kraken']) AS venue,
        to_timestamp(epoch_us(datetime) // 300000000 * 300) AS open_time
    FROM tick_buffer
)
SELECT series, venue, count(*) AS candles, count(*) - count(open) AS missing_candles,
    min(open_time) FILTER (open IS NULL) AS first_missing
FROM candles LEFT JOIN (SELECT DISTINCT * FROM bar_history) USING (series, venue, open_time)
GROUP BY ALL
