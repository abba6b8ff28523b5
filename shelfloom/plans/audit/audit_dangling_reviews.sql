WITH marks AS (
    SELECT unnest(['', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', 'NULL', 'null', 'None',
        '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN']) AS mark
)
SELECT asin, count(*) AS n_reviews
FROM (SELECT CASE WHEN asin NOT IN (FROM marks) THEN asin END AS asin FROM reviews)
ANTI JOIN products_csv USING (asin)
GROUP BY asin
