"""Brute-force DuckDB reference queries for job results, run against views named after the input tables."""

BENCHMARK_CONTAMINATION = r"""
WITH texts AS (
    SELECT 'document' AS side, doc_id AS id, text FROM documents
    UNION ALL
    SELECT 'item', item_id, text FROM benchmark
), words AS (
    SELECT side, id, regexp_extract_all(lower(text), '[\pL\pN\pM]+') AS words FROM texts
), shingles AS (
    SELECT DISTINCT side, id,
           unnest([array_to_string(words[i:i + 4], ' ') FOR i IN range(1, len(words) - 3)]) AS shingle
    FROM words
), items AS (
    SELECT id, shingle, count(*) OVER (PARTITION BY id) AS size FROM shingles WHERE side = 'item'
), hits AS (
    SELECT d.id AS doc_id, count(*) / any_value(i.size) AS containment
    FROM shingles d JOIN items i USING (shingle)
    WHERE d.side = 'document'
    GROUP BY d.id, i.id
    HAVING containment >= 0.8
)
SELECT doc_id, count(containment) > 0 AS contaminated, count(containment) AS n_items,
       coalesce(max(containment), 0) AS containment
FROM documents LEFT JOIN hits USING (doc_id)
GROUP BY doc_id
"""

NEAREST_EMBEDDINGS = """
WITH vectors AS (
    SELECT vec_id, [floor(1024 * x::DOUBLE)::BIGINT FOR x IN embedding] AS vector
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scores AS (
    SELECT q.vec_id AS query_id, c.vec_id,
           coalesce(list_sum([pair[1] * pair[2] FOR pair IN list_zip(q.vector, c.vector)]), 0)::BIGINT AS score
    FROM vectors q JOIN vectors c ON c.vec_id <> q.vec_id
    WHERE q.vec_id % 100 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INTEGER AS rank, vec_id, score
FROM scores
QUALIFY rank <= 10
"""
