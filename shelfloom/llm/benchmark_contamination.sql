WITH split AS MATERIALIZED (
    SELECT doc_id, item_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT doc_id, text FROM documents UNION ALL BY NAME SELECT item_id, text FROM benchmark)
),
patterns AS MATERIALIZED (
    SELECT item_id, width, array_to_string(words[place:place + width - 1], ' ') AS passage
    FROM (
        SELECT item_id, words, least(len(words), 13) AS width,
            unnest(range(1, len(words) - width + 2)) AS place
        FROM split WHERE item_id IS NOT NULL AND len(words) > 0
    )
),
passages AS (
    SELECT doc_id, width, unnest(places) AS place,
        unnest([array_to_string(words[p:p + width - 1], ' ') FOR p IN places]) AS passage
    FROM (
        SELECT doc_id, words, width, range(1, len(words) - width + 2) AS places
        FROM split, (SELECT DISTINCT width FROM patterns) WHERE doc_id IS NOT NULL
    )
),
hits AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit, list_sort(list(DISTINCT item_id::VARCHAR)) AS items
    FROM (
        SELECT doc_id, item_id, unnest(range(place, place + width)) AS word
        FROM passages JOIN patterns USING (passage, width)
    )
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(hits.n_hit, 0) AS n_hit,
    coalesce(len(items), 0) AS n_items,
    sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
    coalesce(20 * hits.n_hit >= len(words), false) AS contaminated
FROM split LEFT JOIN hits USING (doc_id)
WHERE doc_id IS NOT NULL
