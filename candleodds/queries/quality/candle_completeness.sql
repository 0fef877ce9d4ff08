SELECT v.venue, band_lo, band_hi, count(market_id) AS candles,
    coalesce(sum(ticks), 0)::BIGINT AS ticks, coalesce(sum(valid_ticks), 0)::BIGINT AS valid_ticks
FROM (
    SELECT venue, unnest([0, 1, 50, 99, 100]) AS band_lo, unnest([1, 50, 99, 100, 101]) AS band_hi
    FROM (SELECT unnest(['binance', 'coinbase', 'kraken']) AS venue)
) v LEFT JOIN ${market_completeness} m ON m.venue = v.venue AND pct_valid >= band_lo AND pct_valid < band_hi
GROUP BY ALL
