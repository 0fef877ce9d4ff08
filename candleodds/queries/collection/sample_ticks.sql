WITH quotes AS (
    SELECT * FROM ${decode_quotes}
    WHERE received_at >= to_timestamp(candle_ts)
    QUALIFY row_number() OVER (
        PARTITION BY series, candle_ts, side, received_at ORDER BY seq DESC, event_index DESC
    ) = 1
), spots AS (
    SELECT * FROM ${decode_spot_prices}
    QUALIFY row_number() OVER (PARTITION BY series, venue, received_at ORDER BY seq DESC) = 1
), markets AS (
    SELECT m.*, least(to_timestamp(m.candle_ts + 30),
        (SELECT min(received_at) FROM quotes q WHERE q.series = m.series AND q.candle_ts = m.candle_ts)) AS first_tick
    FROM ${market_catalog} m
    WHERE EXISTS (
        SELECT 1 FROM feed_messages f WHERE f.series = m.series AND f.received_at >= m.candle_start
            AND f.received_at < m.candle_end
    )
), grid AS (
    SELECT series, candle_ts, unnest(range(first_tick, candle_end, INTERVAL 1 SECOND)) AS datetime, market_id
    FROM markets
)
SELECT g.*, y.price AS yes_price, n.price AS no_price, b.price AS btc_binance, c.price AS btc_coinbase,
    k.price AS btc_kraken
FROM grid g
ASOF LEFT JOIN (FROM quotes WHERE side = 'YES') y ON y.series = g.series AND y.candle_ts = g.candle_ts
    AND y.received_at <= g.datetime
ASOF LEFT JOIN (FROM quotes WHERE side = 'NO') n ON n.series = g.series AND n.candle_ts = g.candle_ts
    AND n.received_at <= g.datetime
ASOF LEFT JOIN (FROM spots WHERE venue = 'binance') b ON b.series = g.series AND b.received_at <= g.datetime
ASOF LEFT JOIN (FROM spots WHERE venue = 'coinbase') c ON c.series = g.series AND c.received_at <= g.datetime
ASOF LEFT JOIN (FROM spots WHERE venue = 'kraken') k ON k.series = g.series AND k.received_at <= g.datetime
