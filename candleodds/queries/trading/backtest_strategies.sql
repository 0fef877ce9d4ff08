WITH entries AS (
    SELECT s.*, c.stop_loss_delta FROM ${strategy_signals} s JOIN strategy_configs c USING (strategy_id) WHERE tradeable
), stops AS (
    SELECT e.strategy_id, e.seq, min(t.datetime) AS stopped_at, arg_min(t.yes_price, (t.datetime, t.seq)) AS exit_price
    FROM entries e JOIN ${serving_features} t USING (market_id)
    WHERE (t.datetime, t.seq) > (e.datetime, e.seq) AND e.yes_price > 0
        AND t.yes_price <= e.yes_price - e.stop_loss_delta
    GROUP BY ALL
)
SELECT strategy_id, seq, concat_ws(':', strategy_id, epoch_us(datetime), seq) AS trade_id, market_id, model_id,
    datetime AS opened_at, yes_price, time_remaining, predicted_prob, edge,
    if(exit_price IS NULL, r.resolved_yes, NULL) AS resolved_yes, coalesce(stopped_at, r.resolved_at) AS resolved_at,
    CASE WHEN exit_price IS NOT NULL THEN exit_price / yes_price - 1
        WHEN r.resolved_yes THEN 1 / nullif(yes_price, 0) * 0.98 - 1 WHEN NOT r.resolved_yes THEN -1 END AS pnl,
    CASE WHEN exit_price IS NOT NULL THEN 'stop_loss' WHEN r.resolved_yes IS NOT NULL THEN 'resolved' END
        AS exit_reason,
    exit_price
FROM entries LEFT JOIN stops USING (strategy_id, seq) LEFT JOIN ${resolution_signals} r USING (market_id)
