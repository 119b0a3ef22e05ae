WITH texts AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents UNION ALL SELECT true, item_id, text FROM benchmark)
), widths AS (
    SELECT DISTINCT least(len(words), 10) AS width FROM texts WHERE is_item AND len(words) > 0
), words AS (
    SELECT is_item, id, len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
), windows AS (
    SELECT is_item, id, width, place, string_agg(word, ' ') OVER (
        PARTITION BY is_item, id, width ORDER BY place ROWS BETWEEN CURRENT ROW AND width - 1 FOLLOWING) AS phrase
    FROM words JOIN widths ON NOT is_item OR width = least(n_words, 10)
    QUALIFY place + width - 1 <= n_words
), hits AS (
    SELECT document.id, item.id::VARCHAR AS item_id, unnest(range(document.place, document.place + document.width)) AS place
    FROM windows document JOIN windows item USING (phrase)
    WHERE item.is_item AND NOT document.is_item
), summary AS (
    SELECT id, count(DISTINCT place) AS n_hit, list_sort(list(DISTINCT item_id)) AS items FROM hits GROUP BY id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
    sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256, summary.n_hit IS NOT NULL AS contaminated
FROM texts LEFT JOIN summary USING (id)
WHERE NOT is_item
