WITH cells AS (
    SELECT example_id, unnest(range(21)) AS variable, unnest(list_append(features, overall)) AS value
    FROM rating_train
    WHERE len(features) = 20
),
pairs AS (
    SELECT a.variable AS var_a, b.variable AS var_b, a.value AS x, b.value AS y
    FROM cells AS a JOIN cells AS b USING (example_id)
    WHERE a.variable < b.variable AND isfinite(a.value) AND isfinite(b.value)
)
SELECT var_a::INTEGER AS var_a, var_b::INTEGER AS var_b, count(x) AS n_rows,
    CASE WHEN min(x) < max(x) AND min(y) < max(y)
        THEN corr(x, y) END AS correlation
FROM (SELECT var_a, unnest(range(var_a + 1, 21)) AS var_b FROM range(21) AS variables(var_a))
LEFT JOIN pairs USING (var_a, var_b)
GROUP BY ALL
