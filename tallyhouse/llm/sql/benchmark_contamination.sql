WITH docs AS MATERIALIZED (
    SELECT row_number() OVER () AS doc, doc_id,
        regexp_extract_all(
            translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
        ) AS words
    FROM documents
), items AS (
    SELECT item_id::VARCHAR AS item_id,
        regexp_extract_all(
            translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
        ) AS words,
        least(len(words), 13) AS width
    FROM benchmark
), item_windows AS (
    SELECT item_id, width,
        unnest([array_to_string(words[i:i + width - 1], ' ') FOR i IN range(1, len(words) - width + 2)]) AS passage
    FROM items
    WHERE len(words) > 0
), doc_words AS (
    SELECT doc, len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) AS start
    FROM docs
), doc_windows AS (
    SELECT doc, width, start, string_agg(word, ' ') OVER (
        PARTITION BY doc, width ORDER BY start ROWS BETWEEN CURRENT ROW AND width - 1 FOLLOWING
    ) AS passage
    FROM doc_words JOIN (SELECT DISTINCT width FROM item_windows) ON n_words >= width
), hit_words AS (
    SELECT doc, item_id, unnest(range(start, start + width)) AS word
    FROM doc_windows JOIN item_windows USING (width, passage)
), hits AS (
    SELECT doc, count(DISTINCT word) AS hit_words, count(DISTINCT item_id) AS items,
        string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS item_ids
    FROM hit_words
    GROUP BY doc
)
SELECT doc_id, len(words) AS n_words, coalesce(hit_words, 0) AS n_hit, coalesce(hits.items, 0) AS n_items,
    sha256(coalesce(item_ids, '')) AS items_sha256, n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM docs LEFT JOIN hits USING (doc)
