WITH candles AS (
    SELECT market_id, epoch_us(min(datetime)) // 300000000 AS candle FROM tick_archive GROUP BY ALL
), counts AS (
    SELECT candle, time_bucket, pct_index, count(*) AS n, count(*) FILTER (rose) AS sum_yes
    FROM ${lookup_observations} JOIN candles USING (market_id)
    GROUP BY ALL
), entries AS (
    SELECT seq, market_id, datetime AS opened_at, yes_price, sum(n)::BIGINT AS cell_n,
        sum(sum_yes) / sum(n) AS predicted_prob,
        predicted_prob - yes_price AS edge, resolved_yes, pnl
    FROM ${lookup_candidates} JOIN candles USING (market_id) JOIN counts USING (time_bucket, pct_index)
    WHERE counts.candle < candles.candle
    GROUP BY seq, market_id, datetime, yes_price, resolved_yes, pnl
    HAVING cell_n >= 10 AND edge BETWEEN 0.01 AND 0.15
), stops AS (
    SELECT e.seq, arg_min(t.yes_price, (t.datetime, t.seq)) AS stop_price
    FROM entries e JOIN ${serving_features} t USING (market_id)
    WHERE (t.datetime, t.seq) > (e.opened_at, e.seq) AND t.yes_price <= e.yes_price - 0.15
    GROUP BY ALL
)
SELECT *, coalesce(stop_price / yes_price - 1, pnl) AS pnl_with_stop FROM entries LEFT JOIN stops USING (seq)
