WITH chosen AS (
    SELECT * FROM ${closed_trades}
    WHERE side = 'YES' AND yes_price >= 0.40 AND yes_price < 0.97 AND time_remaining BETWEEN 100 AND 285
        AND edge BETWEEN 0.01 AND 0.15 AND pct_change_binance IS DISTINCT FROM 0
)
SELECT * EXCLUDE (profitable_share) FROM ${candle_statistics}
