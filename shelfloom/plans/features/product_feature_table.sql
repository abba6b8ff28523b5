WITH ratings AS (
    SELECT asin,
        avg(overall) FILTER (isfinite(overall)) AS meanRating,
        count(overall) FILTER (isfinite(overall)) AS countRating
    FROM reviews
    GROUP BY asin
),
neighbor_prices AS (
    SELECT link.asin, avg(target.price) AS meanPriceAlsoViewed
    FROM (SELECT asin, unnest(related['also_viewed']) AS dst FROM products) AS link
    JOIN products AS target ON target.asin = link.dst AND isfinite(target.price)
    GROUP BY link.asin
),
narrowed AS (
    SELECT *, try_cast(price AS FLOAT)::DOUBLE AS single,
        CASE WHEN isfinite(single) THEN single END AS known_price
    FROM products
)
SELECT narrowed.asin, meanRating, countRating,
    nullif(categories[1][1], '') AS category,
    map_keys(salesrank)[1] AS bestSalesCategory,
    map_values(salesrank)[1] AS bestSalesRank,
    nullif(len(related['also_viewed']), 0)::INTEGER AS countAlsoViewed,
    meanPriceAlsoViewed,
    coalesce(known_price, avg(known_price) OVER ()) AS meanImputedPrice,
    coalesce(nullif(title, ''), 'unknown') AS unknownImputedTitle
FROM narrowed LEFT JOIN ratings USING (asin) LEFT JOIN neighbor_prices USING (asin)
