WITH priced AS (
    SELECT asin, coalesce(categories[1][1], '') AS name,
        CASE WHEN isfinite(price) THEN price END AS price
    FROM products
),
pairs AS (SELECT name, price, overall FROM priced JOIN reviews USING (asin) WHERE isfinite(overall)),
sizes AS (
    SELECT name, count(*) AS n_products, count(price) AS n_priced, avg(price) AS mean_price
    FROM priced
    GROUP BY name
),
ratings AS (SELECT name, count(*) AS n, avg(overall) AS mean_rating FROM pairs GROUP BY name),
correlations AS (
    SELECT name, CASE WHEN min(price) < max(price) AND min(overall) < max(overall)
        THEN corr(price, overall) END AS price_rating_corr
    FROM pairs
    WHERE price IS NOT NULL
    GROUP BY name
)
SELECT nullif(name, '') AS category, n_products, n_priced, mean_price,
    coalesce(n, 0) AS n_ratings, mean_rating, price_rating_corr
FROM sizes LEFT JOIN ratings USING (name) LEFT JOIN correlations USING (name)
