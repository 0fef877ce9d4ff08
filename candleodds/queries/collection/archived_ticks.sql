-- The tick archive with NaN as null, and btc_usd standing in for a missing btc_binance.
SELECT * REPLACE (
    if(isnan(yes_price), NULL, yes_price) AS yes_price,
    if(isnan(no_price), NULL, no_price) AS no_price,
    coalesce(if(isnan(btc_binance), NULL, btc_binance), if(isnan(btc_usd), NULL, btc_usd)) AS btc_binance,
    if(isnan(btc_coinbase), NULL, btc_coinbase) AS btc_coinbase,
    if(isnan(btc_kraken), NULL, btc_kraken) AS btc_kraken,
    if(isnan(btc_usd), NULL, btc_usd) AS btc_usd,
    if(isnan(open_btc_binance), NULL, open_btc_binance) AS open_btc_binance,
    if(isnan(open_btc_coinbase), NULL, open_btc_coinbase) AS open_btc_coinbase,
    if(isnan(open_btc_kraken), NULL, open_btc_kraken) AS open_btc_kraken,
    if(isnan(ema9_value), NULL, ema9_value) AS ema9_value,
    if(isnan(ema20_value), NULL, ema20_value) AS ema20_value,
    if(isnan(ema34_value), NULL, ema34_value) AS ema34_value,
    if(isnan(prev_body_pct), NULL, prev_body_pct) AS prev_body_pct,
    if(isnan(prev_wick_ratio), NULL, prev_wick_ratio) AS prev_wick_ratio,
    if(isnan(prev_rel_volume), NULL, prev_rel_volume) AS prev_rel_volume
)
FROM tick_archive
