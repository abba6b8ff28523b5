WITH neighbor_prices AS (
    SELECT link.asin, avg(target.price) AS meanPriceAlsoViewed
    FROM (SELECT asin, unnest(related['also_viewed']) AS dst FROM products) AS link
    JOIN products AS target ON target.asin = link.dst AND isfinite(target.price)
    GROUP BY link.asin
)
SELECT products.asin, meanPriceAlsoViewed,
    nullif(len(related['also_viewed']), 0)::INTEGER AS countAlsoViewed
FROM products LEFT JOIN neighbor_prices USING (asin)
