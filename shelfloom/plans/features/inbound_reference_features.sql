WITH links AS (
    SELECT * FROM (
        SELECT src, category, entry.key AS relation, unnest(entry.value) AS dst
        FROM (SELECT asin AS src, nullif(categories[1][1], '') AS category,
            unnest(map_entries(related)) AS entry FROM products)
    )
    WHERE src IS NOT NULL AND dst IS NOT NULL
)
SELECT asin, count(DISTINCT src) AS n_referrers,
    count(DISTINCT src) FILTER (relation = 'also_viewed') AS n_also_viewed_by,
    count(DISTINCT category) AS n_referrer_categories
FROM (SELECT DISTINCT asin FROM products WHERE asin IS NOT NULL)
LEFT JOIN (FROM links WHERE src <> dst) ON dst = asin
GROUP BY asin
