WITH catalog AS ${market_catalog}, tokens AS (
    SELECT series, candle_ts, market_id, 'YES' AS side, yes_token_id AS asset_id FROM catalog
    UNION ALL
    SELECT series, candle_ts, market_id, 'NO', no_token_id FROM catalog
)
SELECT seq, event_index, candle_ts, side, series, market_id, received_at, event_type, price
FROM ${feed_events} JOIN tokens USING (series, asset_id)
WHERE venue = 'operator' AND event_type IN ('best_bid_ask', 'last_trade_price', 'price_change')
