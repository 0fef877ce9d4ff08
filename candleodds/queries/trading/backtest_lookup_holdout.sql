WITH earlier AS (
    SELECT market_id FROM tick_archive
    GROUP BY market_id
    QUALIFY row_number() OVER (ORDER BY min(datetime), market_id) <= floor(0.8 * count(*) OVER ())
), cells AS (
    SELECT time_bucket, pct_index, count(*) AS cell_n, count(*) FILTER (rose) / count(*) AS predicted_prob
    FROM ${lookup_observations} SEMI JOIN earlier USING (market_id)
    GROUP BY ALL
)
SELECT seq, market_id, datetime AS opened_at, yes_price, cell_n, predicted_prob, predicted_prob - yes_price AS edge,
    resolved_yes, pnl
FROM ${lookup_candidates} ANTI JOIN earlier USING (market_id) JOIN cells USING (time_bucket, pct_index)
WHERE cell_n >= 10 AND edge BETWEEN 0.01 AND 0.15
