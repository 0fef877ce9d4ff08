SELECT market_id,
    coalesce(last(yes_price ORDER BY datetime, seq), 0.5) AS yes_price,
    coalesce(last(no_price ORDER BY datetime, seq), 0.5) AS no_price,
    coalesce(arg_max(btc_binance, (datetime, seq)), 0) AS btc_binance,
    0e0 AS pct_change_binance, 0e0 AS pct_change_coinbase, 0e0 AS pct_change_kraken, 300 AS time_remaining,
    0e0 AS ema9_value, 0e0 AS ema20_value, 0e0 AS ema34_value, 0e0 AS ema9_dist, 0e0 AS ema20_dist, 0e0 AS ema34_dist,
    0e0 AS prev_body_pct, 0e0 AS prev_wick_ratio, 1e0 AS prev_rel_volume, 0e0 AS prev_green
FROM ${archived_ticks}
GROUP BY market_id
