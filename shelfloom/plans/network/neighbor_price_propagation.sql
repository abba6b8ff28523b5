WITH RECURSIVE nodes AS (
    SELECT asin, avg(price) FILTER (isfinite(price)) AS price
    FROM products
    WHERE asin IS NOT NULL
    GROUP BY asin
),
edges AS (
    SELECT DISTINCT src, dst
    FROM (SELECT asin AS src, unnest(related['also_viewed']) AS dst FROM products)
    WHERE src <> dst AND dst IN (SELECT asin FROM nodes)
),
priced(asin, price, wave) USING KEY (asin) AS (
    SELECT asin, price, 0 FROM nodes WHERE price IS NOT NULL
    UNION ALL
    SELECT src, avg(target.price), (SELECT max(wave) + 1 FROM priced)
    FROM edges JOIN recurring.priced AS target ON target.asin = dst
    WHERE src NOT IN (SELECT asin FROM recurring.priced)
    GROUP BY src
)
SELECT asin, priced.price, wave AS filled_in_round FROM nodes LEFT JOIN priced USING (asin)
