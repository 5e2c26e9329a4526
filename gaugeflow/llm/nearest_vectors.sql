WITH components AS (
    SELECT vec_id, unnest(range(len(embedding))) AS dimension,
           floor(1024 * unnest(embedding)::DOUBLE)::BIGINT AS value
    FROM embeddings
    WHERE len(embedding) = len([x FOR x IN embedding IF isfinite(x)])
), scores AS (
    SELECT q.vec_id AS query_id, c.vec_id, sum(q.value * c.value)::BIGINT AS score
    FROM components AS q JOIN components AS c USING (dimension)
    WHERE q.vec_id % 100 = 0 AND c.vec_id <> q.vec_id
    GROUP BY ALL
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank,
       vec_id, score
FROM scores
QUALIFY rank <= 10
