SELECT strategy_id, unnest(range(len(feature_importance)))::INT AS feature_index, model_id, algorithm,
    unnest(feature_importance, recursive := true)
FROM ${latest_versions}
WHERE status = 'usable'
