WITH presence AS (
    UNPIVOT (
        SELECT seq AS tick, COLUMNS(* EXCLUDE (has_binance, has_coinbase, has_kraken)) IS NOT NULL,
            true AS time_remaining,
            has_binance AS pct_change_binance, has_coinbase AS pct_change_coinbase, has_kraken AS pct_change_kraken
        FROM ${move_availability}
    ) ON COLUMNS(* EXCLUDE (tick)) INTO NAME feature VALUE present
), totals AS (
    SELECT count(DISTINCT market_id) AS markets, count(*) AS total_rows,
        (SELECT list(column_name) FROM (DESCRIBE tick_archive))
            || ['time_remaining', 'pct_change_binance', 'pct_change_coinbase', 'pct_change_kraken'] AS known
    FROM tick_archive
), coverage AS (
    SELECT *, total_rows - (SELECT count(DISTINCT tick) FROM presence WHERE NOT present
        AND list_contains(features, feature)) AS valid_rows
    FROM strategy_configs, totals
    WHERE features IS NOT NULL
)
SELECT strategy_id, markets, total_rows, valid_rows, 100 * valid_rows / nullif(total_rows, 0) AS pct_valid,
    [name FOR name IN features IF NOT list_contains(known, name)] AS missing_columns
FROM coverage
