SELECT t.seq, c.candle_ts, t.* EXCLUDE (seq), c.* EXCLUDE (series, candle_ts, market_id)
FROM ${buffered_ticks} t JOIN ${closed_candles} c ON c.series = t.series AND c.market_id = t.market_id
WHERE t.datetime >= to_timestamp(c.candle_ts) AND t.datetime < to_timestamp(c.candle_ts + 300)
