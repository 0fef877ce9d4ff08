WITH ticks AS (
    SELECT seq, market_id, datetime, yes_price, no_price, min(datetime) OVER whole AS first_tick,
        last_value(btc_binance IGNORE NULLS) OVER so_far AS binance,
        last_value(btc_coinbase IGNORE NULLS) OVER so_far AS coinbase,
        last_value(btc_kraken IGNORE NULLS) OVER so_far AS kraken,
        first_value(COLUMNS('^(btc|open|above|below|ema|prev).*') IGNORE NULLS) OVER whole AS "\0"
    FROM ${archived_ticks}
    WINDOW so_far AS (PARTITION BY market_id ORDER BY datetime, seq),
        whole AS (PARTITION BY market_id ORDER BY datetime,
            seq ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
), opened AS (
    SELECT *, nullif(coalesce(open_btc_binance, btc_binance), 0) AS binance_open,
        nullif(coalesce(open_btc_coinbase, btc_coinbase), 0) AS coinbase_open,
        nullif(coalesce(open_btc_kraken, btc_kraken), 0) AS kraken_open
    FROM ticks
)
SELECT seq, market_id, datetime,
    (binance - binance_open) / binance_open AS pct_change_binance,
    (coinbase - coinbase_open) / coinbase_open AS pct_change_coinbase,
    (kraken - kraken_open) / kraken_open AS pct_change_kraken,
    greatest(0, floor(300 - (epoch_us(datetime) - epoch_us(first_tick)) / 1e6))::INT AS time_remaining,
    yes_price, no_price, yes_price + no_price - 1 AS spread,
    COLUMNS('^(above|below)_.*')::DOUBLE AS "\0", ema9_value, ema20_value, ema34_value,
    (binance_open - ema9_value) / binance_open AS ema9_dist,
    (binance_open - ema20_value) / binance_open AS ema20_dist,
    (binance_open - ema34_value) / binance_open AS ema34_dist,
    COLUMNS('^prev_.*')::DOUBLE AS "\0", resolved_yes
FROM opened JOIN ${label_markets} USING (market_id)
WHERE spread IS NOT NULL AND pct_change_binance IS NOT NULL AND resolved_yes IS NOT NULL
