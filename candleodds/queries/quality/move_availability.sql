-- Each archived tick, and whether each venue's move can be computed on it.
SELECT *,
    coalesce(first_value(btc_binance IGNORE NULLS) OVER so_far <> 0, false) AS has_binance,
    coalesce(first_value(btc_coinbase IGNORE NULLS) OVER so_far <> 0, false) AS has_coinbase,
    coalesce(first_value(btc_kraken IGNORE NULLS) OVER so_far <> 0, false) AS has_kraken
FROM ${archived_ticks}
WINDOW so_far AS (PARTITION BY market_id ORDER BY datetime, seq)
