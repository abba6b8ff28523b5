SELECT review_id, asin,
    CASE WHEN isfinite(overall) THEN overall END AS overall,
    CASE WHEN isfinite(price) THEN price END AS price,
    nullif(categories[1][1], '') AS category
FROM reviews JOIN products USING (asin)
