WITH marks AS (
    SELECT unnest(['', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', 'NULL', 'null', 'None',
        '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN']) AS mark
),
lines AS (
    SELECT file_name,
        regexp_full_match(raw_line || ',', '(("([^"]|"")*"|[^",][^,]*|),){6}') AS accepted,
        list_transform(
            regexp_extract_all(raw_line || ',', '("(?:[^"]|"")*"|[^",][^,]*|),', 1),
            lambda field: if(field LIKE '"%', replace(field[2:-2], '""', '"'), field)
        ) AS fields
    FROM review_lines
    WHERE raw_line NOT IN ('', 'review_id,reviewer_id,asin,overall,summary,unix_review_time')
),
headers AS (
    SELECT 'review_lines' AS table_name, unnest(range(6)) AS place,
        unnest(['review_id', 'reviewer_id', 'asin', 'overall', 'summary', 'unix_review_time'])
            AS column_name
    UNION ALL
    SELECT 'products_csv', unnest(range(8)),
        unnest(['asin', 'title', 'price', 'categories', 'salesrank', 'related', 'brand',
            'description'])
),
cells AS (
    SELECT 'review_lines' AS table_name, unnest(range(6)) AS place, unnest(fields) AS cell
    FROM lines
    WHERE accepted
    UNION ALL
    SELECT 'products_csv', unnest(range(8)),
        unnest([asin, title, price, categories, salesrank, related, brand, description])
    FROM products_csv
),
parsed AS (
    SELECT *,
        CASE WHEN regexp_full_match(cell, ' *[+-]?[0-9]+ *')
            THEN try_cast(cell AS BIGINT) END AS whole,
        CASE WHEN regexp_full_match(cell, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
            AND isfinite(try_cast(cell AS DOUBLE)) THEN try_cast(cell AS DOUBLE) END AS number
    FROM cells
),
kinds AS (
    SELECT table_name, place,
        CASE
            WHEN cell IS NULL OR cell IN (FROM marks) THEN 'missing'
            WHEN whole IS NOT NULL THEN 'whole'
            WHEN number IS NOT NULL THEN 'decimal'
            ELSE 'text'
        END AS kind
    FROM parsed
)
SELECT table_name, column_name,
    count(*) FILTER (kind = 'missing') AS n_missing,
    count(*) FILTER (kind = 'whole') AS n_whole,
    count(*) FILTER (kind = 'decimal') AS n_decimal,
    count(*) FILTER (kind = 'text') AS n_text,
    CASE
        WHEN column_name = 'asin' OR n_text > 0 OR n_whole + n_decimal = 0 THEN 'string'
        WHEN n_decimal > 0 THEN 'double'
        ELSE 'bigint'
    END AS inferred_type
FROM headers LEFT JOIN kinds USING (table_name, place)
GROUP BY table_name, column_name
