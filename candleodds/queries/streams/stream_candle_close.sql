SELECT series, market_id, to_timestamp(epoch_us(datetime) // 300000000 * 300) AS candle_start,
    to_timestamp(epoch_us(datetime) // 300000000 * 300 + 300) AS candle_end,
    count(*) AS ticks, count(yes_price + no_price) AS quoted_ticks, min(datetime) AS first_tick,
    max(datetime) AS last_tick,
    arg_min(btc_binance, (datetime, seq)) AS first_spot, arg_max(btc_binance, (datetime, seq)) AS last_spot,
    arg_max(yes_price, (datetime, seq)) AS last_yes_price
FROM ${buffered_ticks}
GROUP BY ALL
