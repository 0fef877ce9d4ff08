SELECT series, count(*) AS ticks, count(DISTINCT market_id) AS markets, count(DISTINCT candle_ts) AS candles,
    min(datetime) AS first_tick, max(datetime) AS last_tick,
    (epoch_us(last_tick) - epoch_us(first_tick)) / 1e6 AS duration_seconds,
    count(*) FILTER (complete) AS complete_ticks, count(DISTINCT market_id) FILTER (complete) AS complete_markets,
    100 * (ticks - complete_ticks) / ticks AS pct_dropped
FROM ${ticks_with_moves}
GROUP BY series
