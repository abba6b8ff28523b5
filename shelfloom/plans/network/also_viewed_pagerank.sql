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
degrees AS (
    SELECT asin, count(*) OVER () AS n_nodes,
        (SELECT count(*) FROM edges WHERE dst = asin) AS in_degree,
        (SELECT count(*) FROM edges WHERE src = asin) AS out_degree
    FROM nodes
),
scores(step, asin, score, out_degree) AS (
    SELECT 0, asin, 1 / n_nodes, out_degree FROM degrees
    UNION ALL
    SELECT step + 1, asin,
        0.15 / n_nodes + 0.85 * (coalesce(received, 0)
            + sum(if(scores.out_degree = 0, score, 0)) OVER () / n_nodes),
        scores.out_degree
    FROM scores
    JOIN degrees USING (asin)
    LEFT JOIN (
        SELECT dst AS asin, sum(score / out_degree) AS received
        FROM edges JOIN scores ON asin = src
        GROUP BY dst
    ) USING (asin)
    WHERE step < 20
)
SELECT asin, score, in_degree, degrees.out_degree
FROM scores JOIN degrees USING (asin)
WHERE step = 20
