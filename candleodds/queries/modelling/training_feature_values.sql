-- The training features with one row per tick and feature.
SELECT seq, resolved_yes, feature, value
FROM (SELECT * REPLACE (time_remaining::DOUBLE AS time_remaining) FROM ${training_features})
UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE (seq, market_id, datetime, resolved_yes))))
