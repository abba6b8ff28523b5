WITH links AS (
    SELECT * FROM (
        SELECT src, entry.key AS relation, unnest(entry.value) AS dst
        FROM (SELECT asin AS src, unnest(map_entries(related)) AS entry FROM products)
    )
    WHERE src IS NOT NULL AND dst IS NOT NULL
),
pairs AS (SELECT relation, src, dst, count(*) AS n FROM links GROUP BY ALL)
SELECT pair.relation, sum(pair.n)::BIGINT AS n_links, count(*) AS n_distinct,
    count(*) FILTER (NOT EXISTS (FROM products WHERE asin = pair.dst)) AS n_dangling,
    count(*) FILTER (pair.src = pair.dst) AS n_self,
    count(back.n) FILTER (pair.src <> pair.dst) AS n_mutual
FROM pairs AS pair
LEFT JOIN pairs AS back
    ON back.relation = pair.relation AND back.src = pair.dst AND back.dst = pair.src
GROUP BY pair.relation
