"""Simple DuckDB reference queries that define the exact expected results of the corpus queries."""

NEAREST_EMBEDDINGS_SQL = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), products AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_dot_product(q.vector, c.vector)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id <> c.vec_id
    WHERE q.vec_id % 50 = 0
)
SELECT query_id,
       (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank,
       vec_id, score
FROM products
QUALIFY rank <= 5
"""

EXACT_DUPLICATES_SQL = r"""
WITH normalised AS (
    SELECT doc_id, length(coalesce(text, '')) AS code_points,
           regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS content
    FROM documents
)
SELECT doc_id, first_value(doc_id) OVER preference AS keep_id,
       count(*) OVER (PARTITION BY content) AS group_size,
       row_number() OVER preference = 1 AS kept, sha256(content) AS text_sha256
FROM normalised
WINDOW preference AS (PARTITION BY content ORDER BY code_points DESC, doc_id)
"""

_WORDS_CTE = r"""
words AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
)"""

NEAR_DUPLICATES_SQL = f"""
WITH RECURSIVE {_WORDS_CTE}, shingles AS (
    SELECT DISTINCT doc_id, unnest(list_transform(
        range(greatest(len(words) - 4, 1)), lambda i: array_to_string(words[i + 1:i + 5], ' ')
    )) AS shingle
    FROM words WHERE len(words) > 0
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles
    FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY ALL
), in_common AS (
    SELECT a.doc_id, b.doc_id AS other, count(*) AS overlap
    FROM shingles a JOIN shingles b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id GROUP BY ALL
), links AS (
    SELECT c.doc_id, other
    FROM in_common c JOIN sizes a ON a.doc_id = c.doc_id JOIN sizes b ON b.doc_id = other
    WHERE 100 * overlap >= 75 * (a.n_shingles + b.n_shingles - overlap)
), reach AS (
    SELECT doc_id, doc_id AS reached FROM sizes
    UNION
    SELECT links.doc_id, reached FROM links JOIN reach ON reach.doc_id = other
    WHERE reached < links.doc_id
)
SELECT doc_id, n_shingles,
       (SELECT min(reached) FROM reach WHERE reach.doc_id = sizes.doc_id) AS component_id,
       (SELECT count(*) FROM links WHERE links.doc_id = sizes.doc_id) AS n_links
FROM sizes
"""

FILTER_INTERACTIONS_SQL = r"""
WITH RECURSIVE texts AS (
    SELECT doc_id, coalesce(lang, '') AS part, coalesce(text, '') AS body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words
    FROM documents
), verdicts AS (
    SELECT doc_id, part, concat(
        if(len(words) < 200, 'A', ''),
        if(100 * len(list_distinct(words)) < 50 * len(words), 'B', ''),
        if(100 * len(regexp_extract_all(body, '[A-Z]')) > 3 * length(body), 'C', ''),
        if(regexp_matches(body, '[#$%&*|]'), 'D', ''),
        if(doc_id > min(doc_id) OVER (PARTITION BY body), 'E', '')) AS failed
    FROM texts
), kinds AS (
    SELECT part, failed, doc_id IN (SELECT doc_id FROM labels WHERE quality = 1) AS is_good,
           doc_id IN (SELECT doc_id FROM labels WHERE toxic = 1) AS is_toxic, count(*) AS docs
    FROM verdicts GROUP BY 1, 2, 3, 4
), orders AS (
    SELECT '' AS filter_order
    UNION ALL
    SELECT filter_order || letter FROM orders, unnest(['A', 'B', 'C', 'D', 'E']) AS l(letter)
    WHERE NOT contains(filter_order, letter)
), fates AS (
    SELECT *, step::INT AS step_no, filter_order[step] AS letter,
           list_min([i FOR i IN range(1, 6) IF contains(failed, filter_order[i])] || [6]) AS gone
    FROM kinds, orders, range(1, 6) AS s(step) WHERE length(filter_order) = 5
), counts AS (
    SELECT part, filter_order, step_no AS step,
           sum(if(gone > step_no, docs, 0))::BIGINT AS kept,
           sum(if(gone = step_no, docs, 0))::BIGINT AS removed,
           sum(if(gone < step_no AND contains(failed, letter), docs, 0))::BIGINT AS redundant,
           sum(if(failed = letter, docs, 0))::BIGINT AS unique_fails,
           sum(if(gone = step_no AND is_good, docs, 0))::BIGINT AS good_lost,
           sum(if(gone = step_no AND is_toxic, docs, 0))::BIGINT AS toxic_lost
    FROM fates GROUP BY 1, 2, 3
)
SELECT *, (sum(removed) OVER (PARTITION BY part, filter_order[step]))::BIGINT AS shapley FROM counts
"""
