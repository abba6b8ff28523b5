WITH rated AS (
    SELECT DISTINCT review_id, reviewer_id, asin, overall, received_at FROM reviews WHERE isfinite(overall)
),
known AS (
    SELECT *,
        CASE WHEN asin IS NOT NULL THEN avg(overall) OVER product END AS product_rating,
        count(asin) OVER product AS n_product,
        CASE WHEN reviewer_id IS NOT NULL THEN avg(overall) OVER author END AS reviewer_rating,
        count(reviewer_id) OVER author AS n_reviewer
    FROM rated
    WINDOW
        product AS (PARTITION BY asin ORDER BY epoch_us(received_at)
            RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
        author AS (PARTITION BY reviewer_id ORDER BY epoch_us(received_at)
            RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
),
winners AS (
    SELECT review_id, change_type, price, salesrank
    FROM rated JOIN product_updates AS u ON u.asin = rated.asin AND u.received_at < rated.received_at
    WHERE changed_at IS NOT NULL AND change_type IN ('upsert', 'delete')
    QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY changed_at DESC, update_id DESC) = 1
),
listings AS (
    SELECT review_id, avg(price) FILTER (isfinite(price)) AS price,
        min(map_values(salesrank)[1]) AS bestSalesRank
    FROM (
        SELECT review_id, price, salesrank FROM winners WHERE change_type = 'upsert'
        UNION ALL
        SELECT review_id, price, salesrank
        FROM (SELECT * FROM rated ANTI JOIN winners USING (review_id)) JOIN products USING (asin)
    )
    GROUP BY review_id
)
SELECT review_id, CASE WHEN received_at < TIMESTAMP '2024-07-01' THEN 'train' ELSE 'test' END AS split,
    overall, price, bestSalesRank, product_rating, n_product, reviewer_rating, n_reviewer
FROM known LEFT JOIN listings USING (review_id)
