SELECT word, count(*) AS n_occurrences, count(DISTINCT row_id) AS n_titles
FROM (
    SELECT row_id, unnest(string_split(lower(title), ' ')) AS word
    FROM (SELECT row_number() OVER () AS row_id, title FROM products_processed)
)
GROUP BY word
HAVING n_occurrences >= 100
