-- Every pair of vectors with one label is compared.
WITH RECURSIVE usable AS (
    SELECT vec_id, label, embedding::DOUBLE[] AS vector
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
        AND len([x FOR x IN embedding IF x <> 0]) > 0
), links AS (
    SELECT a.vec_id, b.vec_id AS other
    FROM usable a JOIN usable b ON a.label = b.label AND len(a.vector) = len(b.vector)
    WHERE a.vec_id <> b.vec_id AND list_cosine_similarity(a.vector, b.vector) >= 0.93
), reached (vec_id, root) AS (
    SELECT vec_id, vec_id FROM embeddings
    UNION
    SELECT other, root FROM reached JOIN links USING (vec_id) WHERE root < other
)
SELECT vec_id, coalesce(any_value(n), 0) AS n_links, min(root) AS component_id,
    vec_id = min(root) AS kept
FROM reached LEFT JOIN (SELECT vec_id, count(*) AS n FROM links GROUP BY vec_id) USING (vec_id)
GROUP BY vec_id
