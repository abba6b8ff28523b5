WITH ratings AS (
    SELECT asin,
        avg(overall) FILTER (isfinite(overall)) AS meanRating,
        count(overall) FILTER (isfinite(overall)) AS countRating
    FROM reviews
    GROUP BY asin
),
ranks AS (
    SELECT map_keys(salesrank)[1] AS bestSalesCategory, asin,
        min(map_values(salesrank)[1]) AS bestSalesRank
    FROM products
    WHERE asin IS NOT NULL AND map_values(salesrank)[1] IS NOT NULL
    GROUP BY ALL
)
SELECT bestSalesCategory,
    (row_number() OVER (PARTITION BY bestSalesCategory ORDER BY bestSalesRank, asin))::INTEGER
        AS position,
    asin, bestSalesRank, meanRating, countRating
FROM ranks LEFT JOIN ratings USING (asin)
QUALIFY position <= 10
