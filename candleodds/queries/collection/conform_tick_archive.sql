SELECT seq, series, market_id, datetime,
    epoch_us(datetime) // 300000000 * 300 AS candle_ts,
    make_timestamp(epoch_us(datetime))::DATE AS tick_date,
    count(btc_usd) OVER (PARTITION BY market_id) > 0 AS is_legacy,
    * EXCLUDE (seq, series, market_id, datetime, btc_usd)
FROM ${archived_ticks}
