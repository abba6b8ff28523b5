WITH titles AS MATERIALIZED (
    SELECT row_number() OVER () AS row_id, *, string_split(lower(title), ' ') AS tokens
    FROM (
        SELECT false AS is_listed, asin, title, category FROM products_processed
        UNION ALL
        SELECT true, asin, title, nullif(categories[1][1], '') FROM products
    )
),
elements AS MATERIALIZED (
    SELECT row_id, dimension, sum(coalesce(vector[dimension + 1]::DOUBLE, 0)) / count(*) AS value
    FROM (
        SELECT row_id, vector, unnest(range(16)) AS dimension
        FROM (SELECT row_id, unnest(tokens) AS word FROM titles) LEFT JOIN word_vectors USING (word)
    )
    GROUP BY ALL
),
centroids AS (
    SELECT category AS title_category, dimension, avg(value) AS mean_value
    FROM titles JOIN elements USING (row_id)
    WHERE NOT is_listed
    GROUP BY ALL
),
closest AS (
    SELECT row_id, title_category,
        sum(value * mean_value) / sqrt(sum(value * value) * sum(mean_value * mean_value)) AS similarity
    FROM titles JOIN elements USING (row_id) JOIN centroids USING (dimension)
    WHERE is_listed
    GROUP BY row_id, title_category
    HAVING sum(value * value) > 0 AND sum(mean_value * mean_value) > 0
    QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY similarity DESC, title_category) = 1
)
SELECT asin, category, title_category, similarity, coalesce(category, title_category) AS imputedCategory
FROM titles LEFT JOIN closest USING (row_id)
WHERE is_listed
