"""Reference DuckDB queries for the corpus jobs expressible in plain SQL. Tests compare job output to these."""

TOP_INNER_PRODUCTS_SQL = """
WITH usable AS (
    SELECT vec_id, [floor(1024 * x::DOUBLE) FOR x IN embedding] AS steps
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scored AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.steps, c.steps)::BIGINT AS score
    FROM usable q JOIN usable c ON q.vec_id <> c.vec_id
    WHERE q.vec_id % 100 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank,
       vec_id, score
FROM scored
QUALIFY rank <= 10
"""

ARCHIVED_PAGES_SQL = """
WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload FROM pages
), owned AS (
    SELECT *, CASE WHEN strlen(payload) >= 1000
                   THEN nullif(max(page_id) OVER (PARTITION BY payload), page_id) END AS refers_to
    FROM payloads
)
SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS payload_digest,
       CASE WHEN refers_to IS NULL THEN 'response' ELSE 'revisit' END AS record_type, refers_to
FROM owned
"""

FILTER_INTERACTIONS_SQL = r"""
WITH RECURSIVE texts AS (
    SELECT doc_id, coalesce(source, '') AS part, coalesce(text, '') AS body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words
    FROM documents
), judged AS (
    SELECT doc_id, part, concat(
        if(len(words) < 200, 'A', ''),
        if(100 * list_unique(words) < 50 * len(words), 'B', ''),
        if(100 * len(regexp_extract_all(body, '[A-Z]')) > 2 * length(body), 'C', ''),
        if(regexp_matches(body, '[#$%&*|]'), 'D', ''),
        if(doc_id > min(doc_id) OVER (PARTITION BY body), 'E', '')) AS failed
    FROM texts
), kinds AS (
    SELECT part, failed, count(*) AS n,
           count(*) FILTER (quality = 1) AS n_good, count(*) FILTER (toxic = 1) AS n_toxic
    FROM judged LEFT JOIN labels USING (doc_id) GROUP BY ALL
), beginnings(filter_order) AS (
    SELECT '' UNION ALL
    SELECT filter_order || letter FROM beginnings, unnest(['A', 'B', 'C', 'D', 'E']) AS letters(letter)
    WHERE NOT contains(filter_order, letter)
), applied AS (
    SELECT *, filter_order[step] AS letter,
           coalesce(list_min([place FOR place IN range(1, 6) IF contains(failed, filter_order[place])]), 6)
               AS leaves_at
    FROM kinds, beginnings, range(1, 6) AS steps(step) WHERE length(filter_order) = 5
)
SELECT part, filter_order, step::INT AS step,
       sum(if(leaves_at > step, n, 0))::BIGINT AS kept,
       sum(if(leaves_at = step, n, 0))::BIGINT AS removed,
       sum(if(leaves_at < step AND contains(failed, letter), n, 0))::BIGINT AS redundant,
       sum(if(failed = letter, n, 0))::BIGINT AS unique_fails,
       sum(if(leaves_at = step, n_good, 0))::BIGINT AS good_lost,
       sum(if(leaves_at = step, n_toxic, 0))::BIGINT AS toxic_lost,
       (sum(removed) OVER (PARTITION BY part, letter))::BIGINT AS shapley
FROM applied GROUP BY part, filter_order, step, letter
"""
