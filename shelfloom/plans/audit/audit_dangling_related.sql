WITH marks AS (
    SELECT unnest(['', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', 'NULL', 'null', 'None',
        '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN']) AS mark
),
listed AS (SELECT CASE WHEN asin NOT IN (FROM marks) THEN asin END AS asin FROM products_csv),
linked AS (SELECT unnest(regexp_extract_all(related, '[A-Z0-9]{10}')) AS asin FROM products_csv)
SELECT asin, 'dangling' AS problem, count(*) AS n_occurrences
FROM linked ANTI JOIN listed USING (asin)
GROUP BY asin
UNION ALL
SELECT asin, 'unreferenced', count(*)
FROM listed ANTI JOIN linked USING (asin)
GROUP BY asin
