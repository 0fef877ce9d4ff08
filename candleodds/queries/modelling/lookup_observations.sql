-- Every tick's cell, with its market's first time and the outcome that its ticks show.
WITH ticks AS (
    SELECT market_id, datetime, min(datetime) OVER whole AS first_tick,
        last_value(btc_binance IGNORE NULLS) OVER (PARTITION BY market_id ORDER BY datetime, seq) AS spot,
        first_value(btc_binance IGNORE NULLS) OVER whole AS first_spot,
        last_value(btc_binance IGNORE NULLS) OVER whole AS last_spot,
        last_value(yes_price IGNORE NULLS) OVER whole AS last_quote
    FROM ${archived_ticks}
    WINDOW whole AS (PARTITION BY market_id ORDER BY datetime,
        seq ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
)
SELECT market_id, first_tick,
    greatest(0, floor(300 - (epoch_us(datetime) - epoch_us(first_tick)) / 1e6))::INT // 30 * 30 AS time_bucket,
    round_even(coalesce((spot - first_spot) / nullif(first_spot, 0), 0) / 1e-3, 0)::BIGINT AS pct_index,
    if(first_spot IS NULL, last_quote >= 0.5, last_spot > first_spot) AS rose
FROM ticks
WHERE rose IS NOT NULL
