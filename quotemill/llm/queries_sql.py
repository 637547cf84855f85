"""Brute-force reference implementations of the text queries that DuckDB SQL can express."""

ARCHIVED_PAGES = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes,
        sha1(coalesce(html, '')) AS payload_digest
    FROM pages
), owned AS (
    SELECT *, CASE WHEN payload_bytes >= 1000
        THEN nullif(max(page_id) OVER (PARTITION BY payload_digest), page_id) END AS refers_to
    FROM payloads
)
SELECT page_id, payload_bytes, payload_digest,
    if(refers_to IS NULL, 'response', 'revisit') AS record_type, refers_to
FROM owned"""

NEAREST_EMBEDDINGS = """
WITH usable AS (
    SELECT vec_id, embedding::DOUBLE[] AS vector FROM embeddings
    WHERE list_bool_and([coalesce(isfinite(x), false) FOR x IN embedding])
        AND list_bool_or([x <> 0 FOR x IN embedding])
), scored AS (
    SELECT query.vec_id AS query_id, other.vec_id,
        list_cosine_similarity(query.vector, other.vector) AS score
    FROM usable query JOIN usable other ON len(query.vector) = len(other.vector)
    WHERE query.vec_id % 50 = 0 AND other.vec_id <> query.vec_id
)
SELECT query_id,
    row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INTEGER AS rank,
    vec_id, score
FROM scored QUALIFY rank <= 5"""

NEAR_DUPLICATE_CLASSES = r"""
WITH RECURSIVE texts AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, unnest([
        coalesce(array_to_string(words[i:i + 4], ' '), '')
        FOR i IN generate_series(1, greatest(len(words) - 4, 1))
    ]) AS shingle
    FROM texts
), sized AS (
    SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles
), links AS (
    SELECT own.doc_id, other.doc_id AS partner
    FROM sized own JOIN sized other ON own.shingle = other.shingle AND own.doc_id <> other.doc_id
    GROUP BY own.doc_id, other.doc_id, own.size, other.size
    HAVING 5 * count(*) >= 4 * (own.size + other.size - count(*))
), reached AS (
    SELECT doc_id, doc_id AS member FROM documents
    UNION
    SELECT reached.doc_id, partner FROM reached JOIN links ON links.doc_id = member
)
SELECT doc_id, min(member) AS class_id,
    (SELECT count(*) FROM links WHERE links.doc_id = reached.doc_id) AS n_links
FROM reached GROUP BY doc_id"""
