SELECT model_id, config_id,
    row_number() OVER (PARTITION BY config_id ORDER BY trained_at DESC, model_id DESC) AS version_rank,
    trained_at, algorithm, feature_names, training_rows, test_rows, metrics.auc_roc, metrics.brier_score,
    metrics.accuracy
FROM model_versions
WHERE config_id IN (SELECT strategy_id FROM strategy_configs)
