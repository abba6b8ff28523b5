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
both_ways AS (SELECT src, dst FROM edges UNION SELECT dst, src FROM edges),
lowest(asin, component) USING KEY (asin) AS (
    SELECT asin, asin FROM nodes
    UNION ALL
    SELECT known.asin, min(changed.component)
    FROM lowest AS changed
    JOIN both_ways ON src = changed.asin
    JOIN recurring.lowest AS known ON known.asin = dst
    WHERE changed.component < known.component
    GROUP BY known.asin
)
SELECT asin, component, count(*) OVER (PARTITION BY component) AS component_size FROM lowest
