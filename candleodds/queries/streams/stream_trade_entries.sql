SELECT strategy_id, seq, concat_ws(':', strategy_id, epoch_us(f.datetime), seq) AS trade_id, f.market_id,
    f.datetime AS opened_at, f.yes_price, no_price, spread, pct_change_binance, f.time_remaining, 'YES' AS side,
    model_id, predicted_prob, edge, 1e0 AS stake
FROM ${strategy_signals} JOIN ${serving_features} f USING (seq)
WHERE tradeable
