WITH links AS (
    SELECT * FROM (
        SELECT src, entry.key AS relation, unnest(entry.value) AS dst
        FROM (SELECT asin AS src, unnest(map_entries(related)) AS entry FROM products)
    )
    WHERE src IS NOT NULL AND dst IS NOT NULL
),
ratings AS (
    SELECT asin, avg(overall) AS meanRating
    FROM reviews SEMI JOIN products USING (asin)
    WHERE isfinite(overall)
    GROUP BY asin
)
SELECT src AS asin, relation, count(*) AS n_links, count(target.meanRating) AS n_rated,
    avg(target.meanRating) AS meanNeighborRating, max(own.meanRating) AS meanRating
FROM links
LEFT JOIN ratings AS target ON target.asin = dst
LEFT JOIN ratings AS own ON own.asin = src
GROUP BY src, relation
