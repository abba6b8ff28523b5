WITH elements AS (
    SELECT src, entry.key AS relation,
        CAST(generate_subscripts(entry.value, 1) - 1 AS INTEGER) AS position,
        unnest(entry.value) AS dst
    FROM (SELECT asin AS src, unnest(map_entries(related)) AS entry FROM products)
)
SELECT *, EXISTS (FROM products WHERE asin = dst) AS dst_listed
FROM elements
WHERE src IS NOT NULL AND dst IS NOT NULL
