WITH paths AS (
    SELECT row_id, price, unnest(categories) AS names
    FROM (SELECT row_number() OVER () AS row_id, * FROM products)
),
nodes AS (
    SELECT DISTINCT row_id, price, array_to_string(names[:depth], ' > ') AS path, depth
    FROM (SELECT *, generate_subscripts(names, 1) AS depth FROM paths)
    WHERE len([name FOR name IN names[:depth] IF name <> '']) = depth
)
SELECT path, depth::INTEGER AS depth, count(*) AS n_products,
    avg(price) FILTER (isfinite(price)) AS mean_price
FROM nodes
GROUP BY ALL
