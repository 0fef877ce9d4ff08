WITH responses AS (
    SELECT seq, series, candle_ts, received_at, condition_id, series || '-' || candle_ts AS slug,
        arg_max(token, place) FILTER (label IN ('yes', 'up')) AS yes_token_id,
        arg_max(token, place) FILTER (label IN ('no', 'down')) AS no_token_id
    FROM ${response_outcomes}
    GROUP BY ALL
)
SELECT series, candle_ts, coalesce(condition_id, slug) AS market_id, slug, yes_token_id, no_token_id,
    to_timestamp(candle_ts) AS candle_start, to_timestamp(candle_ts + 300) AS candle_end
FROM responses
WHERE yes_token_id <> '' AND no_token_id <> ''
QUALIFY row_number() OVER (PARTITION BY series, candle_ts ORDER BY received_at, seq) = 1
