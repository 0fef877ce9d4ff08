WITH files AS (
    SELECT seq, resolved_at, CASE WHEN json_valid(body) THEN body::JSON END AS content
    FROM resolution_files
    WHERE ends_with(file_name, '.json')
), signals AS (
    SELECT seq, content ->> 'market_id' AS market_id, TRY_CAST(content ->> 'candle_ts' AS BIGINT) AS candle_ts,
        CASE WHEN json_type(content, '$.resolved_yes_gamma') = 'BOOLEAN'
            THEN (content ->> 'resolved_yes_gamma') = 'true' END AS resolved_yes_gamma,
        CASE WHEN json_type(content, '$.resolved_yes_binance') = 'BOOLEAN'
            THEN (content ->> 'resolved_yes_binance') = 'true' END AS resolved_yes_binance,
        coalesce(resolved_yes_gamma, resolved_yes_binance) AS resolved_yes, resolved_at
    FROM files
)
SELECT * EXCLUDE (seq) FROM signals
WHERE market_id IS NOT NULL AND resolved_yes IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY market_id ORDER BY resolved_at, seq) = 1
