SELECT market_id, venue, count(*) AS ticks, count(*) FILTER (has_move) AS valid_ticks,
    round_even(1000 * valid_ticks / ticks, 0) / 10 AS pct_valid
FROM (
    SELECT market_id, unnest(['binance', 'coinbase', 'kraken']) AS venue,
        unnest([has_binance, has_coinbase, has_kraken]) AS has_move
    FROM ${move_availability}
)
GROUP BY market_id, venue
