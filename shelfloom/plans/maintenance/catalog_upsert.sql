WITH winners AS (
    SELECT * FROM product_updates
    WHERE asin IS NOT NULL AND changed_at IS NOT NULL AND change_type IN ('upsert', 'delete')
    QUALIFY row_number() OVER (PARTITION BY asin ORDER BY changed_at DESC, update_id DESC) = 1
)
SELECT asin, title, CASE WHEN isfinite(price) THEN price END AS price, categories,
    map_entries(salesrank) AS salesrank, map_entries(related) AS related, update_id
FROM (
    SELECT * FROM products ANTI JOIN winners USING (asin)
    UNION ALL BY NAME
    SELECT * FROM winners WHERE change_type = 'upsert'
)
