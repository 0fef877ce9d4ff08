WITH ticks AS (SELECT *, epoch_us(datetime) // 60000000 AS minute FROM ${move_availability}), minutes AS (
    SELECT to_timestamp(minute * 60) AS minute_start, count(seq) AS ticks, avg(has_binance::INT) AS share_binance,
        avg(has_coinbase::INT) AS share_coinbase, avg(has_kraken::INT) AS share_kraken
    FROM (SELECT unnest(generate_series(min(minute), max(minute))) AS minute FROM ticks) LEFT JOIN ticks USING (minute)
    GROUP BY minute
)
SELECT *, min(minute_start) FILTER (share_binance > 0) OVER () AS first_binance,
    min(minute_start) FILTER (share_coinbase > 0) OVER () AS first_coinbase,
    min(minute_start) FILTER (share_kraken > 0) OVER () AS first_kraken
FROM minutes
