-- One row per outcome label in a response, with the token and price at the same position.
WITH bodies AS (
    SELECT seq, series, candle_ts, received_at, CASE WHEN json_valid(payload) THEN payload::JSON END AS body
    FROM market_responses
), lists AS (
    SELECT * EXCLUDE (body), body ->> 'conditionId' AS condition_id,
        try(json_extract_string(body ->> 'outcomes', '$[*]')) AS labels,
        try(json_extract_string(body ->> 'clobTokenIds', '$[*]')) AS tokens,
        try(json_extract_string(body ->> 'outcomePrices', '$[*]')) AS prices
    FROM bodies
)
SELECT seq, series, candle_ts, received_at, condition_id, place,
    lower(labels[place]) AS label, tokens[place] AS token, TRY_CAST(prices[place] AS DOUBLE) AS price
FROM (SELECT *, unnest(range(1, len(labels) + 1)) AS place FROM lists)
