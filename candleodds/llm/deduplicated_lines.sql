WITH lines AS (
    SELECT doc_id, line_no, line, list_distinct(regexp_extract_all(line, '[^\x20\x09-\x0D]+')) AS words
    FROM (
        SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS line_no
        FROM (SELECT doc_id, string_split(text, chr(10)) AS parts FROM documents)
    )
),
words AS (SELECT doc_id, line_no, len(words) AS size, unnest(words) AS word FROM lines),
removed AS (
    SELECT DISTINCT later.doc_id, later.line_no, true AS is_removed
    FROM words AS later
    JOIN words AS earlier
        ON later.word = earlier.word
        AND 5 * least(later.size, earlier.size) >= 4 * greatest(later.size, earlier.size)
        AND (earlier.doc_id < later.doc_id OR earlier.doc_id = later.doc_id AND earlier.line_no < later.line_no)
    GROUP BY later.doc_id, later.line_no, later.size, earlier.doc_id, earlier.line_no, earlier.size
    HAVING 5 * count(*) >= 4 * (later.size + earlier.size - count(*))
)
SELECT
    doc_id,
    count(line) AS n_lines,
    count(is_removed) AS n_removed,
    CASE WHEN count(line) > 0 THEN
        coalesce(string_agg(line, chr(10) ORDER BY line_no) FILTER (is_removed IS NULL), '')
    END AS text
FROM documents
LEFT JOIN lines USING (doc_id)
LEFT JOIN removed USING (doc_id, line_no)
GROUP BY doc_id
