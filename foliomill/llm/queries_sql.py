"""DuckDB SQL reference implementations of some of :mod:`foliomill.llm.queries`, written for clarity over speed."""

_WORD_PATTERN = r"'[^\x20\x09-\x0D]+'"
_ASCII_LOWER = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

JACCARD_COMPONENTS = f"""
    WITH RECURSIVE
         texts AS (SELECT doc_id, regexp_extract_all({_ASCII_LOWER}, {_WORD_PATTERN}) AS words FROM documents),
         sets AS (SELECT DISTINCT doc_id, unnest(list_transform(range(1, greatest(len(words) - 3, 2)),
                                                 lambda i: array_to_string(words[i:i + 4], ' '))) AS shingle
                  FROM texts WHERE len(words) > 0),
         sizes AS (SELECT doc_id, count(shingle) AS n FROM texts LEFT JOIN sets USING (doc_id) GROUP BY 1),
         common AS (SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS shared
                    FROM sets a JOIN sets b USING (shingle) GROUP BY ALL),
         links AS (SELECT one, other FROM common JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
                   WHERE 100 * shared >= 80 * (a.n + b.n - shared)),
         reach(doc_id, reached) AS (SELECT doc_id, doc_id FROM sizes
                                    UNION SELECT doc_id, other FROM reach JOIN links ON reached = one)
    SELECT doc_id, n AS n_shingles, min(reached) AS component_id FROM sizes JOIN reach USING (doc_id) GROUP BY ALL"""

NEAREST_VECTORS = """
    WITH vectors AS (SELECT vec_id, list_transform(embedding, lambda x: floor(256 * CAST(x AS DOUBLE))) AS vector
                     FROM embeddings WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)),
         scores AS (SELECT q.vec_id AS query_id, c.vec_id,
                           CAST(list_inner_product(q.vector, c.vector) AS BIGINT) AS score
                    FROM vectors q JOIN vectors c ON q.vec_id <> c.vec_id WHERE q.vec_id % 50 = 0)
    SELECT query_id, CAST(row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id) AS INT) AS rank,
           vec_id, score
    FROM scores QUALIFY rank <= 5"""

WORDS_WITHOUT_EARLIER_PASSAGES = f"""
    WITH words AS (SELECT doc_id, generate_subscripts(listed, 1) AS place, unnest(listed) AS word
                   FROM (SELECT doc_id, regexp_extract_all(text, {_WORD_PATTERN}) AS listed FROM documents)),
         windows AS (SELECT *, count(*) OVER ahead AS width, string_agg(word, ' ') OVER ahead AS passage FROM words
                     WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING)),
         judged AS (SELECT *, width = 13 AND min(doc_id) OVER (PARTITION BY passage) < doc_id AS repeats FROM windows),
         covered AS (SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 12 PRECEDING) AS removed
                     FROM judged)
    SELECT doc_id, count(word) AS n_words, count(*) FILTER (removed) AS n_removed,
           sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
    FROM documents LEFT JOIN covered USING (doc_id) GROUP BY doc_id"""

ARCHIVED_PAGES = """
    WITH payloads AS (SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes,
                             sha1(coalesce(html, '')) AS payload_digest FROM pages),
         referred AS (SELECT *, CASE WHEN payload_bytes >= 1000
                                     THEN nullif(max(page_id) OVER (PARTITION BY payload_digest), page_id)
                                END AS refers_to FROM payloads)
    SELECT page_id, payload_bytes, payload_digest, if(refers_to IS NULL, 'response', 'revisit') AS record_type,
           refers_to
    FROM referred"""
