WITH texts AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM (
        SELECT false AS is_item, doc_id AS id, text FROM documents
        UNION ALL SELECT true, item_id, text FROM benchmark
    )
), windows AS (
    SELECT is_item, id, size, unnest(list_transform(
        range(1, len(words) - size + 2),
        lambda i: {'start': i, 'phrase': array_to_string(words[i:i + size - 1], ' ')}
    ), recursive := true)
    FROM texts, (SELECT DISTINCT least(13, len(words)) AS size FROM texts WHERE is_item)
    WHERE size > 0 AND (NOT is_item OR size = least(13, len(words)))
), hit_words AS (
    SELECT d.id, b.id::VARCHAR AS item, unnest(range(d.start, d.start + d.size)) AS word
    FROM windows d JOIN windows b ON d.phrase = b.phrase AND b.is_item AND NOT d.is_item
)
SELECT id AS doc_id, n_words, count(DISTINCT word) AS n_hit, count(DISTINCT item) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
    n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM (SELECT id, len(words) AS n_words FROM texts WHERE NOT is_item)
LEFT JOIN hit_words USING (id)
GROUP BY id, n_words
