WITH marks AS (
    SELECT unnest(['', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', 'NULL', 'null', 'None',
        '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN']) AS mark
),
-- Each literal is cut into tokens. Its shape has an S for every string, and is checked later.
tokenised AS (
    SELECT text, regexp_extract_all(text,
        $$(?s)'(?:[^'\\]|\\[\\'"nrt]|\\x[[:xdigit:]]{2}|\\u[[:xdigit:]]{4})*'$$
        || $$|"(?:[^"\\]|\\[\\'"nrt]|\\x[[:xdigit:]]{2}|\\u[[:xdigit:]]{4})*"|.$$) AS tokens
    FROM (SELECT DISTINCT categories AS text FROM products_csv)
),
literals AS (
    SELECT text,
        array_to_string([if(length(token) > 1, 'S', lower(token)) FOR token IN tokens], '') AS shape,
        array_to_string([
            if(length(token) = 1, token, to_json(coalesce(array_to_string([
                CASE
                    WHEN length(piece) > 2 THEN chr(CAST('0x' || piece[3:] AS INTEGER))
                    WHEN length(piece) = 2 THEN translate(piece[2], 'nrt', e'\n\r\t')
                    ELSE piece
                END
                FOR piece IN regexp_extract_all(token[2:-2], '(?s)\\x..|\\u....|\\.|.')
            ], ''), ''))::VARCHAR)
            FOR token IN tokens
        ], '') AS json_text
    FROM tokenised
),
category_counts AS (
    SELECT from_json(CASE WHEN regexp_full_match(shape,
            ' *\[ *(\[ *(S *(, *S *)*)?\] *(, *\[ *(S *(, *S *)*)?\] *)*)?\] *')
        THEN json_text END, '[["VARCHAR"]]')[1][1] AS category,
        count(CASE WHEN asin NOT IN (FROM marks) THEN asin END) AS n_products
    FROM products_csv JOIN literals ON text = categories
    GROUP BY ALL
)
SELECT category, n_products,
    CAST(row_number() OVER (ORDER BY n_products DESC, category) AS INTEGER) AS position
FROM category_counts
WHERE category <> ''
