WITH candles AS (SELECT * FROM ${named_candles} WHERE is_shared), markets AS (
    SELECT market_id, row_number() OVER in_time - 1 AS candle_index, sum(pnl) AS together,
        sum(sum(pnl)) OVER in_time AS so_far
    FROM candles
    GROUP BY market_id
    WINDOW in_time AS (ORDER BY min(first_opened_at), market_id)
)
SELECT market_id, strategy_id, candle_index, result AS strategy_pnl, round(together, 9) AS ensemble_pnl,
    round(sum(pnl) OVER (PARTITION BY strategy_id ORDER BY candle_index), 9) AS strategy_running_pnl,
    round(so_far, 9) AS ensemble_running_pnl
FROM candles JOIN markets USING (market_id)
