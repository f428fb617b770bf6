WITH worded AS (
    SELECT doc_id, item_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT doc_id, text FROM documents UNION ALL BY NAME SELECT item_id, text FROM benchmark)
), item_windows AS (
    SELECT item_id, words[place : place + 9] AS phrase
    FROM worded, unnest(generate_series(1, greatest(len(words) - 9, 1))) AS places(place)
    WHERE doc_id IS NULL AND len(words) > 0
), document_windows AS (
    SELECT doc_id, place, size, words[place : place + size - 1] AS phrase
    FROM worded, (SELECT DISTINCT len(phrase) AS size FROM item_windows),
        unnest(generate_series(1, len(words) - size + 1)) AS places(place)
    WHERE doc_id IS NOT NULL
), hits AS (
    SELECT doc_id, item_id::VARCHAR AS item, unnest(range(place, place + size)) AS word
    FROM document_windows JOIN item_windows USING (phrase)
)
SELECT doc_id, len(words) AS n_words, count(DISTINCT word) AS n_hit, count(DISTINCT item) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256, count(word) > 0 AS contaminated
FROM worded LEFT JOIN hits USING (doc_id)
WHERE doc_id IS NOT NULL
GROUP BY doc_id, n_words
