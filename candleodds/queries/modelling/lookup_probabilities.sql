WITH requests AS (
    SELECT request_id, if(isnan(yes_price), NULL, yes_price) AS yes_price,
        (floor(time_remaining / 30) * 30)::INT AS time_bucket,
        round_even(if(isnan(pct_change_binance), NULL, pct_change_binance) / 1e-3, 0)::BIGINT AS pct_index
    FROM predict_requests
)
SELECT request_id, time_bucket, pct_index, n, prob_yes AS raw_prob,
    CASE WHEN n >= 10 THEN prob_yes END AS predicted_prob, predicted_prob - yes_price AS edge
FROM requests LEFT JOIN ${build_lookup_table} USING (time_bucket, pct_index)
