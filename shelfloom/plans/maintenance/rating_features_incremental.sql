WITH quarters AS (
    SELECT asin, date_trunc('quarter', received_at)::DATE AS quarter_start,
        count(overall) FILTER (isfinite(overall)) AS n,
        sum(overall) FILTER (isfinite(overall)) AS total
    FROM reviews
    WHERE asin IS NOT NULL
    GROUP BY ALL
)
SELECT asin, quarter_start, (sum(n) OVER so_far)::BIGINT AS countRating,
    sum(total) OVER so_far / nullif(countRating, 0) AS meanRating,
    if(row_number() OVER so_far = 1, 'insert', 'update') AS merge_action
FROM quarters
WINDOW so_far AS (PARTITION BY asin ORDER BY quarter_start)
