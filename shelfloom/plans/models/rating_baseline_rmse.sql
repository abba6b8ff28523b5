WITH history AS (FROM reviews WHERE isfinite(overall) AND received_at < TIMESTAMP '2024-07-01'),
scored AS (
    SELECT overall,
        (SELECT avg(overall) FROM history) AS overall_mean,
        (SELECT avg(overall) FROM history WHERE asin = later.asin) AS product_mean,
        (SELECT avg(overall) FROM history WHERE reviewer_id = later.reviewer_id) AS author_mean
    FROM reviews AS later
    WHERE isfinite(overall) AND received_at >= TIMESTAMP '2024-07-01'
)
SELECT 'global' AS predictor, count(*) AS n_scored, 0::BIGINT AS n_fallback,
    sqrt(avg((overall - overall_mean) ** 2)) AS rmse
FROM scored
UNION ALL
SELECT 'product', count(*), count(*) - count(product_mean),
    sqrt(avg((overall - coalesce(product_mean, overall_mean)) ** 2))
FROM scored
UNION ALL
SELECT 'reviewer', count(*), count(*) - count(author_mean),
    sqrt(avg((overall - coalesce(author_mean, overall_mean)) ** 2))
FROM scored
