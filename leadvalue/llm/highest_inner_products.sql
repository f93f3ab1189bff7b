-- The twenty highest inner products of quantised embeddings for every twentieth id, by brute force.
WITH vectors AS (
    SELECT vec_id, list_transform(min(embedding), lambda x: floor(64 * x::DOUBLE)) AS whole
    FROM embeddings
    WHERE vec_id IS NOT NULL AND len(embedding) > 0
      AND len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
    GROUP BY vec_id
), scores AS (
    SELECT q.vec_id AS query_id, v.vec_id, list_dot_product(q.whole, v.whole)::BIGINT AS score
    FROM vectors q JOIN vectors v ON len(q.whole) = len(v.whole) AND q.vec_id <> v.vec_id
    WHERE q.vec_id % 20 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INTEGER AS rank, vec_id, score
FROM scores
QUALIFY rank <= 20
