"""Brute-force DuckDB reference queries, used to test the query results that can be expressed in SQL."""

# Reference for the first six columns of `kneser_ney_scores`. DuckDB has no CRC-32 function, so the checksum is
# computed bit by bit over the id's digits.
ADD_ONE_SCORES_SQL = r"""
WITH texts AS (
    SELECT
        doc_id,
        xor(list_reduce(
            flatten([[(ascii(digit) >> bit & 1)::BIGINT FOR bit IN range(8)] FOR digit IN split(doc_id::VARCHAR, '')]),
            lambda crc, bit: xor(crc >> 1, xor(crc & 1, bit) * 3988292384),
            4294967295
        ), 4294967295) % 7 = 2 AS held_out,
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents
), tokens AS (
    SELECT doc_id, held_out, unnest(regexp_extract_all(text, '[^\x20\x09-\x0D]+') || ['the end']) AS token FROM texts
), counts AS (
    SELECT token, count(*) AS seen FROM tokens WHERE NOT held_out GROUP BY token
)
SELECT
    doc_id,
    held_out,
    count(*) AS n_tokens,
    count(seen) AS n_known,
    (SELECT coalesce(sum(seen), 0)::BIGINT FROM counts) AS train_tokens,
    sum(log10((coalesce(seen, 0) + 1) / (SELECT coalesce(sum(seen), 0) + count(*) + 1 FROM counts))) AS base_score
FROM tokens
LEFT JOIN counts USING (token)
GROUP BY doc_id, held_out
"""

_VALID_VECTORS_SQL = """
    SELECT vec_id, embedding::DOUBLE[] AS vector
    FROM embeddings
    WHERE list_bool_and([coalesce(isfinite(x), false) FOR x IN embedding]) AND list_bool_or([x != 0 FOR x IN embedding])
"""

# Reference for all columns of `embedding_near_duplicates`.
COSINE_COMPONENTS_SQL = f"""
WITH RECURSIVE vectors AS ({_VALID_VECTORS_SQL}), links AS (
    SELECT one.vec_id, other.vec_id AS other_id
    FROM vectors one
    JOIN vectors other ON one.vec_id != other.vec_id AND list_cosine_similarity(one.vector, other.vector) >= 0.9
), reached AS (
    SELECT vec_id, vec_id AS root FROM embeddings
    UNION
    SELECT other_id, root FROM reached JOIN links USING (vec_id) WHERE root < other_id
)
SELECT
    vec_id,
    (SELECT count(*) FROM links WHERE links.vec_id = reached.vec_id) AS n_links,
    min(root) AS component_id,
    vec_id = min(root) AS kept
FROM reached
GROUP BY vec_id
"""

# Exact nearest neighbours: the result `embedding_neighbours` would return at 100% recall.
EXACT_NEIGHBOURS_SQL = f"""
WITH vectors AS ({_VALID_VECTORS_SQL}), scored AS (
    SELECT query.vec_id AS query_id, other.vec_id, list_inner_product(query.vector, other.vector) AS score
    FROM vectors query
    JOIN vectors other ON query.vec_id != other.vec_id
    WHERE query.vec_id % 20 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INTEGER AS rank, vec_id, score
FROM scored
QUALIFY rank <= 20
"""
