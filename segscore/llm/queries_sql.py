"""Brute-force DuckDB reference implementations of the queries expressible in SQL, used in tests."""

LINE_DEDUP_SQL = r"""
WITH split AS (
    SELECT row_number() OVER () AS row_no, doc_id, string_split(coalesce(text, ''), chr(10)) AS lines FROM documents
), lines AS (
    SELECT row_no, doc_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no FROM split
), keyed AS (
    SELECT *, translate(
        regexp_replace(line, '^[ \t-\r]+|[ \t-\r]+$', '', 'g'),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
    ) AS line_key FROM lines
), judged AS (
    SELECT *, length(line_key) >= 10 AND doc_id IS DISTINCT FROM min(doc_id) OVER (PARTITION BY line_key) AS is_dropped
    FROM keyed
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (is_dropped) AS n_dropped,
    sha256(coalesce(string_agg(line, chr(10) ORDER BY line_no) FILTER (NOT is_dropped), '')) AS kept_sha256
FROM judged GROUP BY row_no, doc_id
"""

TOP_10_INNER_PRODUCTS_SQL = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(1024 * x::DOUBLE)) AS steps FROM embeddings
    WHERE len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0
), scored AS (
    SELECT asked.vec_id AS query_id, stored.vec_id, list_inner_product(asked.steps, stored.steps)::BIGINT AS score
    FROM vectors AS asked JOIN vectors AS stored ON asked.vec_id != stored.vec_id WHERE asked.vec_id % 100 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INTEGER AS rank, vec_id, score
FROM scored QUALIFY rank <= 10
"""

SHINGLE_COMPONENTS_SQL = r"""
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^ \t-\r]+'
    ) AS words FROM documents
), words AS (
    SELECT doc_id, len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split
), shingles AS (
    SELECT DISTINCT doc_id, concat_ws(' ', word, lead(word) OVER in_text, lead(word, 2) OVER in_text) AS shingle
    FROM words WINDOW in_text AS (PARTITION BY doc_id ORDER BY place) QUALIFY place <= greatest(n_words - 2, 1)
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles FROM split LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), common AS (
    SELECT one.doc_id AS one_id, other.doc_id AS other_id, count(*) AS n_common
    FROM shingles AS one JOIN shingles AS other USING (shingle) GROUP BY ALL
), links AS MATERIALIZED (
    SELECT one_id, other_id FROM common JOIN sizes AS one ON one.doc_id = one_id
    JOIN sizes AS other ON other.doc_id = other_id
    WHERE 100 * n_common >= 90 * (one.n_shingles + other.n_shingles - n_common)
), reachable(doc_id, reached_id) AS (
    SELECT doc_id, doc_id FROM sizes UNION SELECT doc_id, other_id FROM reachable JOIN links ON reached_id = one_id
)
SELECT doc_id, n_shingles, min(reached_id) AS component_id FROM sizes JOIN reachable USING (doc_id) GROUP BY ALL
"""
