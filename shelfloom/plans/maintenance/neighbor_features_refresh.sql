WITH winners AS (
    SELECT * FROM product_updates
    WHERE asin IS NOT NULL AND changed_at IS NOT NULL AND change_type IN ('upsert', 'delete')
    QUALIFY row_number() OVER (PARTITION BY asin ORDER BY changed_at DESC, update_id DESC) = 1
),
catalogs AS (
    SELECT 'old' AS edition, asin, price, related FROM products
    UNION ALL SELECT 'new', asin, price, related FROM products ANTI JOIN winners USING (asin)
    UNION ALL SELECT 'new', asin, price, related FROM winners WHERE change_type = 'upsert'
),
means AS (
    SELECT link.edition, link.asin, avg(target.price) AS mean
    FROM (SELECT edition, asin, unnest(related['also_viewed']) AS dst FROM catalogs) AS link
    JOIN catalogs AS target ON target.edition = link.edition AND target.asin = link.dst
    WHERE isfinite(target.price)
    GROUP BY ALL
)
SELECT asin,
    CASE WHEN max(edition) = 'new' THEN 'added' WHEN min(edition) = 'old' THEN 'removed'
        ELSE 'kept' END AS status,
    max(mean) FILTER (edition = 'old') AS mean_before,
    max(mean) FILTER (edition = 'new') AS mean_after
FROM catalogs LEFT JOIN means USING (edition, asin)
WHERE asin IS NOT NULL
GROUP BY asin
