SELECT asin,
    nullif(categories[1][1], '') AS category,
    map_keys(salesrank)[1] AS bestSalesCategory,
    map_values(salesrank)[1] AS bestSalesRank
FROM products
