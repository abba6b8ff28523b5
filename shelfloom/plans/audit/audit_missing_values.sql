WITH marks AS (
    SELECT unnest(['', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', 'NULL', 'null', 'None',
        '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN']) AS mark
),
table_columns AS (
    SELECT 'reviews' AS table_name, count(*) AS n_rows,
        ['review_id', 'reviewer_id', 'asin', 'overall', 'summary', 'review_text',
            'review_time', 'received_at'] AS names
    FROM reviews
    UNION ALL
    SELECT 'products_csv', count(*),
        ['asin', 'title', 'price', 'categories', 'salesrank', 'related', 'brand',
            'description']
    FROM products_csv
),
cells AS (
    SELECT 'reviews' AS table_name, unnest(range(1, 9)) AS place,
        unnest([review_id::VARCHAR, reviewer_id, asin, overall::VARCHAR, summary, review_text,
            review_time::VARCHAR, received_at::VARCHAR]) AS cell
    FROM reviews
    UNION ALL
    SELECT 'products_csv', unnest(range(1, 9)),
        unnest([asin, title, price, categories, salesrank, related, brand, description])
    FROM products_csv
),
missing AS (
    SELECT table_name, place, column_name, n_rows, count(gap.place) AS n_missing,
        round_even(count(gap.place) * 10000 / nullif(n_rows, 0), 0) / 100 AS pct_missing
    FROM (
        SELECT table_name, n_rows, unnest(range(1, 9)) AS place, unnest(names) AS column_name
        FROM table_columns
    )
    LEFT JOIN (FROM cells WHERE cell IS NULL OR cell IN (FROM marks)) AS gap USING (table_name, place)
    GROUP BY table_name, place, column_name, n_rows
)
SELECT table_name, column_name, n_rows, n_missing, pct_missing FROM missing
