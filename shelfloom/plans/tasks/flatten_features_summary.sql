WITH flat AS (
    SELECT asin,
        nullif(categories[1][1], '') AS category,
        map_keys(salesrank)[1] AS bestSalesCategory,
        map_values(salesrank)[1] AS bestSalesRank
    FROM products
)
SELECT count(asin) AS count_total,
    avg(bestSalesRank) AS mean_bestSalesRank,
    var_samp(bestSalesRank) AS variance_bestSalesRank,
    count(*) - count(category) AS numNulls_category,
    count(DISTINCT category) AS countDistinct_category,
    count(*) - count(bestSalesRank) AS numNulls_bestSalesCategory,
    count(DISTINCT bestSalesCategory) AS countDistinct_bestSalesCategory
FROM flat
