WITH texts AS (
    SELECT *, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT doc_id, text, true AS is_document FROM documents
          UNION ALL BY NAME SELECT item_id::VARCHAR AS item_id, text, false AS is_document FROM benchmark)
), places AS (
    SELECT doc_id, item_id, is_document, len(words) AS n_words, unnest(words) AS word,
           unnest(range(len(words))) AS start, hash(text) AS text_hash
    FROM texts
), runs AS (
    SELECT *, list(word) OVER (PARTITION BY is_document, doc_id, item_id, text_hash ORDER BY start
                               ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING) AS run
    FROM (SELECT DISTINCT * FROM places)
), windows AS (
    SELECT item_id, run FROM runs WHERE NOT is_document AND len(run) = least(n_words, 13)
), hits AS (
    SELECT doc_id, text_hash, w.item_id, unnest(range(start, start + width)) AS place
    FROM runs AS r, (SELECT DISTINCT len(run) AS width FROM windows), windows AS w
    WHERE is_document AND len(r.run) >= width AND r.run[1:width] = w.run
), totals AS (
    SELECT doc_id, text_hash, count(DISTINCT place) AS n_hit,
           list_sort(list_distinct(list(item_id))) AS items
    FROM hits
    GROUP BY ALL
)
SELECT d.doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
       coalesce(len(items), 0) AS n_items,
       sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
       coalesce(20 * n_hit >= len(words), false) AS contaminated
FROM texts AS d
LEFT JOIN totals AS t ON t.doc_id IS NOT DISTINCT FROM d.doc_id AND t.text_hash = hash(d.text)
WHERE is_document
