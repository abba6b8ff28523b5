WITH marks AS (
    SELECT unnest(['', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', 'NULL', 'null', 'None',
        '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN']) AS mark
),
prices AS (
    SELECT asin,
        CASE WHEN regexp_full_match(price, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
            AND isfinite(try_cast(price AS DOUBLE)) THEN try_cast(price AS DOUBLE) END AS price
    FROM products_csv
    WHERE asin NOT IN (FROM marks)
)
SELECT count(*) AS n_pairs,
    CASE WHEN min(price) < max(price) AND min(overall) < max(overall)
        THEN corr(price, overall) END AS correlation,
    round_even(correlation * 100, 0) / 100 + 0 AS q2
FROM reviews JOIN prices USING (asin)
WHERE price IS NOT NULL AND isfinite(overall)
