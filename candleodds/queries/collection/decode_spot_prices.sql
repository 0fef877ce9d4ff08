SELECT seq, event_index, series, if(venue = 'operator', 'oracle', venue) AS venue, received_at, price
FROM ${feed_events} e
WHERE e.venue <> 'operator' OR (event_type = 'crypto_price' AND upper(asset_id) LIKE '%BTC%')
