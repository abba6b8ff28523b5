WITH ratings AS (
    SELECT asin,
        avg(overall) FILTER (isfinite(overall)) AS meanRating,
        count(overall) FILTER (isfinite(overall)) AS countRating
    FROM reviews
    GROUP BY asin
)
SELECT count(products.asin) AS count_total,
    avg(meanRating) AS mean_meanRating,
    var_samp(meanRating) AS variance_meanRating,
    count(*) - count(meanRating) AS numNulls_meanRating,
    avg(countRating) AS mean_countRating,
    var_samp(countRating) AS variance_countRating,
    count(*) - count(countRating) AS numNulls_countRating
FROM products LEFT JOIN ratings USING (asin)
