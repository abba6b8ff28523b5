WITH dictionary AS (
    SELECT category, count(*) AS n_products,
        CAST(row_number() OVER (ORDER BY count(*) DESC, category) - 1 AS INTEGER) AS categoryIndex
    FROM products_processed
    GROUP BY category
)
SELECT category, categoryIndex, n_products, n_products / sum(n_products) OVER () AS share
FROM dictionary
