-- One row per stored model and feature.
SELECT model_id, artifact.intercept, len(feature_names) AS terms, feature_names[place] AS feature,
    artifact.weights[place] AS weight, artifact.means[place] AS mean, nullif(artifact.scales[place], 0) AS scale
FROM (SELECT *, unnest(range(1, len(feature_names) + 1)) AS place FROM model_versions)
