-- One row per event with a finite price in a well-formed socket message.
WITH messages AS MATERIALIZED (
    SELECT DISTINCT seq, series, venue, received_at, CASE WHEN json_valid(payload) THEN payload::JSON END AS body
    FROM feed_messages
), listed AS (
    SELECT *, CASE WHEN venue = 'operator' AND json_type(body) = 'ARRAY' THEN json_extract(body, '$[*]')
        ELSE [body] END AS events
    FROM messages
), events AS (
    SELECT seq, series, venue, received_at, unnest(events) AS event, unnest(range(len(events)))::INT AS event_index
    FROM listed
), priced AS MATERIALIZED (
    SELECT *, event ->> 'event_type' AS event_type, event ->> 'asset_id' AS asset_id,
        TRY_CAST(CASE
            WHEN venue = 'operator' AND (event ->> 'event_type') = 'best_bid_ask' THEN event ->> 'best_ask'
            WHEN venue = 'operator' THEN event ->> 'price'
            WHEN venue = 'binance' THEN event ->> 'p'
            WHEN venue = 'coinbase' AND (event ->> 'type') = 'ticker' THEN event ->> 'price'
            WHEN venue = 'kraken' AND (event ->> 'channel') = 'ticker' THEN event ->> '$.data[0].last'
        END AS DOUBLE) AS price
    FROM events
)
SELECT seq, event_index, series, venue, received_at, event_type, asset_id, price FROM priced WHERE isfinite(price)
