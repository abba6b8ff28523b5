WITH priced AS (
    SELECT asin, nullif(categories[1][1], '') AS category,
        CASE WHEN isfinite(price) THEN price END AS price
    FROM products
),
by_category AS (
    SELECT category, avg(price) AS mean, quantile_disc(price, 0.5) AS middle
    FROM priced
    GROUP BY category
)
SELECT asin, priced.category,
    coalesce(price, mean, (SELECT avg(price) FROM priced)) AS meanImputedPrice,
    coalesce(price, middle, (SELECT quantile_disc(price, 0.5) FROM priced)) AS medianImputedPrice,
    CASE
        WHEN price IS NOT NULL THEN 'own'
        WHEN mean IS NOT NULL THEN 'category'
        WHEN (SELECT avg(price) FROM priced) IS NOT NULL THEN 'catalog'
    END AS source
FROM priced LEFT JOIN by_category USING (category)
