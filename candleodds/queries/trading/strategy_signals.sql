WITH ticks AS ${serving_features}, versions AS (
    SELECT * FROM model_versions QUALIFY row_number()
        OVER (PARTITION BY config_id, trained_at ORDER BY model_id DESC) = 1
), in_force AS MATERIALIZED (
    SELECT t.*, v.model_id, v.artifact IS NOT NULL AND v.feature_names = t.features AS usable
    FROM (
        SELECT seq, market_id, datetime, yes_price, time_remaining, strategy_id, features, entry_rules AS rules
        FROM ticks, strategy_configs
    ) t ASOF JOIN versions v ON v.config_id = t.strategy_id AND v.trained_at <= t.datetime
), applied AS MATERIALIZED (
    SELECT strategy_id, seq, t.* FROM in_force JOIN ${model_terms} t USING (model_id) WHERE usable
), feature_values AS MATERIALIZED ${serving_feature_values}, scored AS (
    SELECT strategy_id, seq, 1 / (1 + exp(-(intercept + sum(weight * (value - mean) / scale)))) AS predicted_prob
    FROM applied JOIN feature_values USING (seq, feature)
    GROUP BY strategy_id, seq, intercept, terms
    HAVING count(weight * (value - mean) / scale) = terms AND NOT isnan(predicted_prob)
)
SELECT strategy_id, seq, market_id, datetime, model_id, yes_price, time_remaining, predicted_prob,
    predicted_prob - yes_price AS edge,
    edge BETWEEN coalesce(rules.min_edge, 0) AND coalesce(rules.max_edge, 'inf')
        AND time_remaining BETWEEN coalesce(rules.min_time, 0) AND coalesce(rules.max_time, 300)
        AND yes_price > coalesce(rules.min_price, 0) AND yes_price < coalesce(rules.max_price, 1) AS tradeable
FROM in_force JOIN scored USING (strategy_id, seq)
