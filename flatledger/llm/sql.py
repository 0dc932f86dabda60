"""Reference implementations of some corpus queries in DuckDB SQL, used as test oracles."""

SUBSTRING_DEDUP_SQL = r"""
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS doc, doc_id,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), words AS (
    SELECT doc, unnest(words) AS word, unnest(range(len(words))) AS place FROM texts
), windows AS (
    SELECT *, CASE WHEN count(*) OVER ahead = 35 THEN string_agg(word, ' ') OVER ahead END AS run
    FROM words
    WINDOW ahead AS (PARTITION BY doc ORDER BY place ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING)
), counted AS (
    SELECT doc, word, place, count(run) OVER (PARTITION BY run) AS copies FROM windows
), judged AS (
    SELECT *, max(copies) OVER (PARTITION BY doc ORDER BY place ROWS 34 PRECEDING) > 1 AS gone
    FROM counted
), cut AS (
    SELECT doc, count(*) FILTER (gone) AS n_removed,
           string_agg(word, ' ' ORDER BY place) FILTER (NOT gone) AS kept
    FROM judged GROUP BY doc
)
SELECT doc_id, len(words) AS n_words, coalesce(n_removed, 0) AS n_removed,
       sha256(coalesce(kept, '')) AS kept_sha256
FROM texts LEFT JOIN cut USING (doc)
"""

NEAR_DUPLICATE_GROUPS_SQL = r"""
WITH RECURSIVE texts AS MATERIALIZED (
    SELECT row_number() OVER () AS doc, doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), words AS (
    SELECT doc, unnest(words) AS word, unnest(range(len(words))) AS place FROM texts
), shingles AS MATERIALIZED (
    SELECT DISTINCT doc, string_agg(word, ' ') OVER ahead AS shingle
    FROM words
    WINDOW ahead AS (PARTITION BY doc ORDER BY place ROWS BETWEEN CURRENT ROW AND 2 FOLLOWING)
    QUALIFY count(*) OVER ahead = 3 OR place = 0
), sizes AS MATERIALIZED (
    SELECT doc, doc_id, count(shingle) AS n_shingles
    FROM texts LEFT JOIN shingles USING (doc) GROUP BY ALL
), common AS (
    SELECT a.doc AS a, b.doc AS b, count(*) AS shared
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
), links AS MATERIALIZED (
    SELECT a, b FROM common JOIN sizes x ON x.doc = a JOIN sizes y ON y.doc = b
    WHERE 100 * shared >= 85 * (x.n_shingles + y.n_shingles - shared)
), reached(doc, other_id) AS (
    SELECT doc, doc_id FROM sizes
    UNION
    SELECT b, other_id FROM reached JOIN links ON doc = a
)
SELECT doc_id, n_shingles, min(other_id) AS component_id,
       min(other_id) IS NOT DISTINCT FROM doc_id AS kept
FROM sizes JOIN reached USING (doc) GROUP BY doc, doc_id, n_shingles
"""

TOP_INNER_PRODUCTS_SQL = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(1024 * x::DOUBLE)) AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), scored AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.vector, c.vector)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id <> c.vec_id
    WHERE q.vec_id % 100 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank,
       vec_id, score
FROM scored QUALIFY rank <= 10
"""
