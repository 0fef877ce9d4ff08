-- The ledger with NaN as null and the move under its current name.
SELECT * EXCLUDE (pct_change_open) REPLACE (
    if(isnan(yes_price), NULL, yes_price) AS yes_price,
    if(isnan(no_price), NULL, no_price) AS no_price,
    if(isnan(btc_usd), NULL, btc_usd) AS btc_usd,
    coalesce(if(isnan(pct_change_binance), NULL, pct_change_binance),
        if(isnan(pct_change_open), NULL, pct_change_open)) AS pct_change_binance,
    if(isnan(spread), NULL, spread) AS spread,
    if(isnan(predicted_prob), NULL, predicted_prob) AS predicted_prob,
    if(isnan(edge), NULL, edge) AS edge,
    if(isnan(stake), NULL, stake) AS stake,
    if(isnan(pnl), NULL, pnl) AS pnl,
    if(isnan(exit_price), NULL, exit_price) AS exit_price
)
FROM trade_ledger
