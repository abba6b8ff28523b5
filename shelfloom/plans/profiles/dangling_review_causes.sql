WITH marks AS (
    SELECT unnest(['', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', 'NULL', 'null', 'None',
        '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN']) AS mark
),
listed AS (SELECT asin FROM products),
dangling AS (
    SELECT asin, count(*) AS n_reviews,
        CASE
            WHEN asin IS NULL OR asin IN (FROM marks) THEN ['missing', NULL]
            WHEN trim(asin, ' ') IN (FROM listed) THEN ['padded', trim(asin, ' ')]
            WHEN upper(trim(asin, ' ')) IN (FROM listed) THEN ['lower_case', upper(trim(asin, ' '))]
            WHEN length(trim(asin, ' ')) BETWEEN 1 AND 10
                AND lpad(upper(trim(asin, ' ')), 10, '0') IN (FROM listed)
                THEN ['lost_zeros', lpad(upper(trim(asin, ' ')), 10, '0')]
            ELSE ['unlisted', NULL]
        END AS finding
    FROM reviews ANTI JOIN products USING (asin)
    GROUP BY asin
)
SELECT asin, n_reviews, finding[1] AS cause, finding[2] AS listed_as FROM dangling
