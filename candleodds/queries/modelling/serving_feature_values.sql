-- The serving features with one row per tick and feature.
SELECT seq, feature, value
FROM (SELECT * REPLACE (time_remaining::DOUBLE AS time_remaining) FROM ${serving_features})
UNPIVOT (value FOR feature IN (COLUMNS(* EXCLUDE (seq, market_id, datetime))))
