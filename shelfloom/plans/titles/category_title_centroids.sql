WITH titles AS MATERIALIZED (
    SELECT row_number() OVER () AS row_id, asin, category, string_split(lower(title), ' ') AS tokens
    FROM products_processed
),
elements AS (
    SELECT row_id, dimension, sum(coalesce(vector[dimension + 1]::DOUBLE, 0)) / count(*) AS value
    FROM (
        SELECT row_id, vector, unnest(range(16)) AS dimension
        FROM (SELECT row_id, unnest(tokens) AS word FROM titles) LEFT JOIN word_vectors USING (word)
    )
    GROUP BY ALL
)
SELECT category, dimension::INTEGER AS dimension, count(*) AS n_titles, avg(value) AS mean_value
FROM titles JOIN elements USING (row_id)
GROUP BY ALL
