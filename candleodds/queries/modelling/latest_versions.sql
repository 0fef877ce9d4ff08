-- Every strategy with its latest model version, if any.
SELECT s.strategy_id, v.*,
    CASE WHEN v.model_id IS NULL THEN 'untrained' WHEN v.artifact IS NULL THEN 'no_artifact'
        WHEN v.feature_names = s.features THEN 'usable' ELSE 'stale_features' END AS status
FROM strategy_configs s LEFT JOIN model_versions v ON v.config_id = s.strategy_id
QUALIFY row_number() OVER (PARTITION BY s.strategy_id ORDER BY v.trained_at DESC, v.model_id DESC) = 1
