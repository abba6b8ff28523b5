WITH frequent AS (
    SELECT word
    FROM (SELECT unnest(string_split(lower(title), ' ')) AS word FROM products_processed)
    GROUP BY word
    HAVING count(*) >= 100
),
directed AS (
    SELECT word, vector::DOUBLE[] AS vector
    FROM word_vectors
    WHERE list_min(vector) <> 0 OR list_max(vector) <> 0
),
pairs AS (
    SELECT a.word, b.word AS synonym, list_cosine_similarity(a.vector, b.vector) AS similarity
    FROM directed AS a JOIN directed AS b ON a.word <> b.word
    WHERE a.word IN (FROM frequent)
)
SELECT word,
    (row_number() OVER (PARTITION BY word ORDER BY similarity DESC, synonym))::INTEGER AS position,
    synonym, similarity
FROM pairs
QUALIFY position <= 10
