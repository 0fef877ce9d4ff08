SELECT seq, market_id, datetime,
    coalesce((btc_binance - open_btc_binance) / nullif(open_btc_binance, 0), 0) AS pct_change_binance,
    coalesce((btc_coinbase - open_btc_coinbase) / nullif(open_btc_coinbase, 0), 0) AS pct_change_coinbase,
    coalesce((btc_kraken - open_btc_kraken) / nullif(open_btc_kraken, 0), 0) AS pct_change_kraken,
    (300 - epoch_us(datetime) // 1000000 % 300)::INT AS time_remaining,
    yes_price, no_price, yes_price + no_price - 1 AS spread,
    (above_ema9 IS TRUE)::DOUBLE AS above_ema9,
    (above_ema20 IS TRUE)::DOUBLE AS above_ema20,
    (above_ema34 IS TRUE)::DOUBLE AS above_ema34,
    (above_all_emas IS TRUE)::DOUBLE AS above_all_emas,
    (below_all_emas IS TRUE)::DOUBLE AS below_all_emas,
    coalesce(ema9_value, 0) AS ema9_value, coalesce(ema20_value, 0) AS ema20_value,
    coalesce(ema34_value, 0) AS ema34_value,
    coalesce((open_btc_binance - t.ema9_value) / nullif(open_btc_binance, 0), 0) AS ema9_dist,
    coalesce((open_btc_binance - t.ema20_value) / nullif(open_btc_binance, 0), 0) AS ema20_dist,
    coalesce((open_btc_binance - t.ema34_value) / nullif(open_btc_binance, 0), 0) AS ema34_dist,
    coalesce(prev_body_pct, 0) AS prev_body_pct, coalesce(prev_wick_ratio, 0) AS prev_wick_ratio,
    coalesce(prev_rel_volume, 1) AS prev_rel_volume, (prev_green IS TRUE)::DOUBLE AS prev_green
FROM ${archived_ticks} t
WHERE yes_price IS NOT NULL AND no_price IS NOT NULL
