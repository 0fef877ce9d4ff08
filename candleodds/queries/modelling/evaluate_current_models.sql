WITH models AS (SELECT strategy_id, model_id FROM ${latest_versions} WHERE status = 'usable'), scored AS (
    SELECT model_id, resolved_yes,
        1 / (1 + exp(-(intercept + list_sum(list(weight * (value - mean) / scale ORDER BY feature))))) AS p
    FROM models JOIN ${model_terms} USING (model_id) JOIN ${training_feature_values} USING (feature)
    GROUP BY model_id, seq, resolved_yes, intercept, terms
    HAVING count(weight * (value - mean) / scale) = terms AND NOT isnan(p)
), ranked AS (
    SELECT *, rank() OVER (PARTITION BY model_id ORDER BY p) + (count(*) OVER (PARTITION BY model_id, p) - 1) / 2
        AS midrank
    FROM scored
)
SELECT strategy_id, model_id, count(p) AS scored_rows, count(*) FILTER (resolved_yes = 1) AS positives,
    (sum(midrank * resolved_yes) - positives * (positives + 1) / 2) / nullif(positives * (scored_rows - positives), 0)
        AS auc_roc,
    avg((p - resolved_yes) ^ 2) AS brier_score, avg(((p > 0.5) = (resolved_yes = 1))::INT) AS accuracy
FROM models LEFT JOIN ranked USING (model_id)
GROUP BY strategy_id, model_id
