SELECT asin, coalesce(nullif(title, ''), 'unknown') AS title, categories[1][1] AS category
FROM products
WHERE category <> ''
