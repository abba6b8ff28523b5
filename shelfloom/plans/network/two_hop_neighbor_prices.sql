WITH nodes AS (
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
reached AS (
    SELECT src, dst FROM edges
    UNION
    SELECT a.src, b.dst FROM edges AS a JOIN edges AS b ON a.dst = b.src WHERE a.src <> b.dst
)
SELECT node.asin, (SELECT count(*) FROM edges WHERE edges.src = node.asin) AS n_one_step,
    count(target.asin) AS n_reached, avg(target.price) AS mean_price
FROM nodes AS node
LEFT JOIN reached ON reached.src = node.asin
LEFT JOIN nodes AS target ON target.asin = reached.dst
GROUP BY node.asin
