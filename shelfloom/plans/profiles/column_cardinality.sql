WITH text_columns AS (
    SELECT 'products' AS table_name, unnest(['asin', 'title']) AS column_name
    UNION ALL SELECT 'reviews', unnest(['reviewer_id', 'asin', 'summary', 'review_text'])
),
cells AS (
    SELECT 'products' AS table_name, column_name, value
    FROM products UNPIVOT INCLUDE NULLS (value FOR column_name IN (asin, title))
    UNION ALL
    SELECT 'reviews', column_name, value
    FROM reviews
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (reviewer_id, asin, summary, review_text))
),
counts AS (SELECT *, count(*) AS n FROM cells GROUP BY ALL)
SELECT table_name, column_name,
    coalesce(max(n) FILTER (value IS NULL), 0) AS n_null,
    coalesce(max(n) FILTER (value = ''), 0) AS n_empty,
    count(value) AS n_distinct,
    first(value ORDER BY n DESC, value) FILTER (value IS NOT NULL) AS top_value,
    coalesce(max(n) FILTER (value IS NOT NULL), 0) AS top_count
FROM text_columns LEFT JOIN counts USING (table_name, column_name)
GROUP BY table_name, column_name
