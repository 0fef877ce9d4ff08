SELECT * FROM ${sample_ticks} JOIN ${closed_candles} USING (series, candle_ts, market_id)
