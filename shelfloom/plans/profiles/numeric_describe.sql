WITH measures AS (
    SELECT 'price' AS measure, price AS value FROM products
    UNION ALL SELECT 'bestSalesRank', map_values(salesrank)[1] FROM products
    UNION ALL SELECT 'overall', overall FROM reviews
)
SELECT measure, count(value) AS n, avg(value) AS mean, stddev_samp(value) AS std,
    min(value) AS minimum,
    quantile_cont(value, 0.25) AS q25,
    quantile_cont(value, 0.5) AS q50,
    quantile_cont(value, 0.75) AS q75,
    max(value) AS maximum
FROM (SELECT unnest(['price', 'bestSalesRank', 'overall']) AS measure)
LEFT JOIN (FROM measures WHERE isfinite(value)) USING (measure)
GROUP BY measure
