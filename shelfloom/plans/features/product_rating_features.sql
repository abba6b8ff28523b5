WITH ratings AS (
    SELECT asin,
        avg(overall) FILTER (isfinite(overall)) AS meanRating,
        count(overall) FILTER (isfinite(overall)) AS countRating
    FROM reviews
    GROUP BY asin
)
SELECT products.asin, meanRating, countRating
FROM products LEFT JOIN ratings USING (asin)
