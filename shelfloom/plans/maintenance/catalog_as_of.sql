WITH versions AS (
    SELECT 0 AS version, NULL::DATE AS quarter_start
    UNION ALL
    SELECT row_number() OVER (ORDER BY quarter_start), quarter_start
    FROM (SELECT DISTINCT date_trunc('quarter', received_at)::DATE AS quarter_start FROM product_updates)
),
winners AS (
    SELECT * FROM versions JOIN product_updates ON date_trunc('quarter', received_at) <= quarter_start
    WHERE asin IS NOT NULL AND changed_at IS NOT NULL AND change_type IN ('upsert', 'delete')
    QUALIFY row_number() OVER (PARTITION BY version, asin ORDER BY changed_at DESC, update_id DESC) = 1
)
SELECT version::INTEGER AS version, quarter_start, asin, title,
    CASE WHEN isfinite(price) THEN price END AS price, categories,
    map_entries(salesrank) AS salesrank, map_entries(related) AS related, update_id
FROM (
    SELECT * FROM (SELECT * FROM versions, products) ANTI JOIN winners USING (version, asin)
    UNION ALL BY NAME
    SELECT * FROM winners WHERE change_type = 'upsert'
)
