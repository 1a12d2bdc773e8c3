WITH worded AS (
    SELECT doc_id, item_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (FROM documents UNION ALL BY NAME FROM benchmark)
), item_windows AS (
    SELECT item_id::VARCHAR AS item, least(len(words), 13) AS size,
        unnest([words[i:i + 12] FOR i IN range(1, greatest(len(words) - 11, 2))]) AS passage
    FROM worded
    WHERE doc_id IS NULL AND len(words) > 0
), doc_windows AS (
    SELECT doc_id, unnest(range(len(words) - size + 1)) AS start,
        unnest([words[i + 1:i + size] FOR i IN range(len(words) - size + 1)]) AS passage
    FROM worded, (SELECT DISTINCT size FROM item_windows)
    WHERE doc_id IS NOT NULL
), hits AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit, list_sort(list_distinct(list(item))) AS items
    FROM (
        SELECT doc_id, item, unnest(range(start, start + size)) AS word
        FROM doc_windows JOIN item_windows USING (passage)
    )
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
    sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
    coalesce(20 * n_hit >= len(words), false) AS contaminated
FROM worded LEFT JOIN hits USING (doc_id)
WHERE doc_id IS NOT NULL
