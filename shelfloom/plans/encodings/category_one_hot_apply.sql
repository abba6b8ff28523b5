WITH dictionary AS (
    SELECT category, count(*) AS n_products,
        CAST(row_number() OVER (ORDER BY count(*) DESC, category) - 1 AS INTEGER) AS categoryIndex
    FROM products_processed
    GROUP BY category
),
codes AS (
    SELECT category, categoryIndex,
        [(slot = categoryIndex)::DOUBLE FOR slot IN range(count(*) OVER ())] AS categoryOneHot
    FROM dictionary
)
SELECT asin, category, categoryIndex, categoryOneHot
FROM (SELECT asin, nullif(categories[1][1], '') AS category FROM products)
LEFT JOIN codes USING (category)
