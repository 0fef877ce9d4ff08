SELECT strategy_id, status, model_id, trained_at, training_rows, metrics.auc_roc, metrics.brier_score, metrics.accuracy,
    CASE WHEN model_id IS NOT NULL
        THEN (SELECT count(DISTINCT market_id) FROM tick_archive WHERE datetime > trained_at) END
            AS candles_since_training
FROM ${latest_versions}
