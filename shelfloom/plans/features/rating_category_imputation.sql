WITH ratings AS (
    SELECT asin,
        avg(overall) FILTER (isfinite(overall)) AS meanRating,
        count(overall) FILTER (isfinite(overall)) AS countRating
    FROM reviews
    GROUP BY asin
),
rated AS (
    SELECT products.asin, nullif(categories[1][1], '') AS category, meanRating,
        CASE WHEN category IS NOT NULL
            THEN avg(meanRating) OVER (PARTITION BY category) END AS category_mean,
        avg(meanRating) OVER () AS catalog_mean
    FROM products LEFT JOIN ratings USING (asin)
)
SELECT asin, category, coalesce(meanRating, category_mean, catalog_mean) AS imputedRating,
    CASE
        WHEN meanRating IS NOT NULL THEN 'own'
        WHEN category_mean IS NOT NULL THEN 'category'
        WHEN catalog_mean IS NOT NULL THEN 'catalog'
    END AS source
FROM rated
