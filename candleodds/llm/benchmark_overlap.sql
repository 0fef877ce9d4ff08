WITH texts AS (
    SELECT false AS is_item, doc_id AS id, text FROM documents UNION ALL SELECT true, item_id, text FROM benchmark
),
worded AS (
    SELECT
        is_item, id,
        regexp_extract_all(
            translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
        ) AS words
    FROM texts
),
placed AS (
    SELECT is_item, id, len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM worded
),
onward AS (
    SELECT
        is_item, id, place, n_words,
        list(word) OVER (PARTITION BY is_item, id ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS words
    FROM placed
),
windows AS (
    SELECT id AS item_id, len(words) AS size, words AS passage
    FROM onward
    WHERE is_item AND len(words) = least(n_words, 10)
),
passages AS (
    SELECT id, place, size, list_slice(words, 1, size) AS passage
    FROM onward JOIN (SELECT DISTINCT size FROM windows) ON size <= len(words)
    WHERE NOT is_item
),
hit_words AS (
    SELECT id, item_id, unnest(range(place, place + size)) AS place FROM passages JOIN windows USING (size, passage)
),
hits AS (
    SELECT id, count(DISTINCT place) AS n_hit, list_sort(list_distinct(list(item_id::VARCHAR))) AS items
    FROM hit_words
    GROUP BY id
)
SELECT
    id AS doc_id,
    len(words) AS n_words,
    coalesce(n_hit, 0) AS n_hit,
    coalesce(len(items), 0) AS n_items,
    sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
    hits.n_hit IS NOT NULL AS contaminated
FROM worded LEFT JOIN hits USING (id)
WHERE NOT is_item
