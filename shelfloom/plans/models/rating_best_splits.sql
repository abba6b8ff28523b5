WITH cells AS (
    SELECT unnest(range(20)) AS feature, unnest(features) AS threshold, overall
    FROM rating_train
    WHERE isfinite(overall) AND len(features) = 20
        AND len([value FOR value IN features IF isfinite(value)]) = 20
),
splits AS (
    SELECT DISTINCT ON (feature, threshold) feature, threshold,
        count(*) OVER at_or_below AS n_left, count(*) OVER above AS n_right,
        avg(overall) OVER at_or_below AS mean_left, avg(overall) OVER above AS mean_right,
        avg(overall) OVER (PARTITION BY feature) AS mean
    FROM cells
    WINDOW at_or_below AS (PARTITION BY feature ORDER BY threshold),
        above AS (PARTITION BY feature ORDER BY threshold
            GROUPS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING)
),
near_best AS (
    SELECT *, (n_left * (mean_left - mean) ** 2 + n_right * (mean_right - mean) ** 2)
        / (n_left + n_right) AS gain
    FROM splits
    WHERE n_right > 0
    QUALIFY gain >= max(gain) OVER (PARTITION BY feature) * (1 - 1e-9)
)
SELECT feature::INTEGER AS feature, threshold, gain, n_left, n_right, mean_left, mean_right
FROM range(20) AS features(feature)
LEFT JOIN (SELECT DISTINCT ON (feature) * FROM near_best ORDER BY threshold) USING (feature)
