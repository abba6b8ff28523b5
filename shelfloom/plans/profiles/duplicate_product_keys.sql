WITH repeated AS (
    SELECT asin, count(*) AS n_rows,
        count(DISTINCT price) FILTER (isfinite(price)) AS n_prices,
        count(DISTINCT title) AS n_titles,
        (SELECT count(*) FROM reviews WHERE reviews.asin = products.asin) AS n_reviews
    FROM products
    WHERE asin IS NOT NULL
    GROUP BY asin
    HAVING n_rows > 1
)
SELECT *, (n_rows - 1) * n_reviews AS extra_pairs FROM repeated
