WITH watched AS (
    SELECT t.*, stop_loss_delta FROM ${stored_trades} t JOIN strategy_configs USING (strategy_id)
    WHERE exit_reason IS NULL AND pnl IS NULL AND NOT isnan(stop_loss_delta)
), stops AS (
    SELECT trade_id, min(t.datetime) AS stopped_at, arg_min(t.yes_price, (t.datetime, t.seq)) AS price
    FROM watched w JOIN ${archived_ticks} t USING (market_id)
    WHERE t.datetime > w.opened_at AND t.no_price IS NOT NULL AND w.yes_price > 0
        AND t.yes_price <= w.yes_price - stop_loss_delta
    GROUP BY ALL
)
SELECT trade_id, strategy_id, market_id, yes_price, if(price IS NULL, NULL, 'stop_loss') AS exit_reason,
    price AS exit_price, stopped_at AS resolved_at, stake * (price / yes_price) - stake AS pnl
FROM watched LEFT JOIN stops USING (trade_id)
