-- Each buffered tick with its candle, time left and move from the stored open.
SELECT t.*, floor(300 - (epoch_us(datetime) - candle_ts * 1000000) / 1e6)::INT AS time_left,
    (btc_binance - b.open) / nullif(b.open, 0) AS pct_change_binance,
    yes_price + no_price + pct_change_binance IS NOT NULL AS complete
FROM (SELECT *, epoch_us(datetime) // 300000000 * 300 AS candle_ts FROM ${buffered_ticks}) t
LEFT JOIN (SELECT DISTINCT * FROM bar_history WHERE venue = 'binance') b
    ON b.series = t.series AND b.open_time = to_timestamp(t.candle_ts)
