WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS steps
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
)
SELECT
    query.vec_id AS query_id,
    row_number() OVER (
        PARTITION BY query.vec_id
        ORDER BY list_dot_product(query.steps, candidate.steps) DESC, candidate.vec_id
    )::INTEGER AS rank,
    candidate.vec_id,
    list_dot_product(query.steps, candidate.steps)::BIGINT AS score
FROM vectors AS query
JOIN vectors AS candidate ON candidate.vec_id <> query.vec_id
WHERE query.vec_id % 50 = 0
QUALIFY rank <= 5
