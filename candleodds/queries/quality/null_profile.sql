WITH counts AS (
    UNPIVOT (
        SELECT count(*) AS total_rows,
            count(CASE WHEN typeof(COLUMNS(*)) <> 'DOUBLE' OR COLUMNS(*)::VARCHAR NOT LIKE '%nan' THEN COLUMNS(*) END)
        FROM tick_archive
    ) ON COLUMNS(* EXCLUDE (total_rows)) INTO NAME column_name VALUE valid_rows
)
SELECT column_name, total_rows, valid_rows, total_rows - valid_rows AS null_rows,
    round_even(1000 * valid_rows / nullif(total_rows, 0), 0) / 10 AS pct_valid,
    round_even(10000 * null_rows / nullif(total_rows, 0), 0) / 100 AS pct_missing,
    CASE WHEN null_rows > 0 THEN row_number() OVER (ORDER BY null_rows DESC, column_name)::INT END AS gap_rank
FROM counts
