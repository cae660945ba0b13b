"""DuckDB SQL equivalents of the queries that produce exact results."""

TOP_INNER_PRODUCTS_SQL = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(1024 * x::DOUBLE)) AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), scores AS (
    SELECT q.vec_id AS query_id, v.vec_id, list_dot_product(q.vector, v.vector)::BIGINT AS score
    FROM vectors q JOIN vectors v ON q.vec_id % 100 = 0 AND q.vec_id != v.vec_id
)
SELECT query_id,
       (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank,
       vec_id, score
FROM scores QUALIFY rank <= 10
"""

SHINGLE_COMPONENTS_SQL = r"""
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), words AS (
    SELECT doc_id, len(words) AS n, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM split
), shingles AS (
    SELECT DISTINCT doc_id, concat_ws(' ', word, lead(word) OVER w, lead(word, 2) OVER w) AS shingle
    FROM words WINDOW w AS (PARTITION BY doc_id ORDER BY place)
    QUALIFY place <= greatest(n - 2, 1)
), sizes AS (
    SELECT doc_id, count(shingle) AS size FROM split LEFT JOIN shingles USING (doc_id) GROUP BY ALL
), common AS (
    SELECT a.doc_id AS a, b.doc_id AS b, count(*) AS n
    FROM shingles a JOIN shingles b ON a.shingle = b.shingle AND a.doc_id != b.doc_id GROUP BY ALL
), links AS MATERIALIZED (
    SELECT a, b FROM common JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * n >= 90 * (x.size + y.size - n)
), reachable(doc_id, other) AS (
    SELECT doc_id, doc_id FROM sizes
    UNION SELECT doc_id, b FROM reachable JOIN links ON other = a
)
SELECT doc_id, size AS n_shingles, min(other) AS component_id,
       (SELECT count(*) FROM links WHERE a = doc_id) AS n_links
FROM sizes JOIN reachable USING (doc_id) GROUP BY doc_id, size
"""

# The leading columns of ``deduplicated_lines``, with windows compared by their text.
LINE_DEDUP_SQL = r"""
WITH lines AS (
    SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS number
    FROM (SELECT doc_id, string_split(text, chr(10)) AS parts FROM documents)
), filled AS (
    SELECT doc_id, number, trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13)) AS content
    FROM lines WHERE content != ''
), windows AS (
    SELECT doc_id, number AS opening, lead(number, 2) OVER w AS closing,
           [content, lead(content) OVER w, lead(content, 2) OVER w] AS contents
    FROM filled WINDOW w AS (PARTITION BY doc_id ORDER BY number) QUALIFY closing IS NOT NULL
), later AS (
    FROM windows QUALIFY row_number() OVER (PARTITION BY contents ORDER BY doc_id, opening) > 1
), covered AS (
    SELECT DISTINCT doc_id, unnest(range(opening, closing + 1)) AS number, true AS goes FROM later
), rebuilt AS (
    SELECT doc_id, count(goes) AS n_gone,
           coalesce(string_agg(line, chr(10) ORDER BY number) FILTER (goes IS NULL), '') AS rest
    FROM lines LEFT JOIN covered USING (doc_id, number) GROUP BY doc_id
)
SELECT doc_id, rest AS text, coalesce(n_gone, 0) AS lines_removed
FROM documents LEFT JOIN rebuilt USING (doc_id)
"""

# The leading columns of ``license_findings``: the positions of base license name matches.
LICENSE_NAMES_SQL = r"""
WITH split AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents
), words AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) - 1 AS place FROM split
), labelled AS (
    SELECT doc_id, place,
           CASE WHEN word IN ('mit', 'apache') AND lead(word) OVER w = 'license' THEN word
                WHEN word = 'general' AND lead(word) OVER w = 'public'
                     AND lead(word, 2) OVER w = 'license' THEN 'gpl'
           END AS label
    FROM words WINDOW w AS (PARTITION BY doc_id ORDER BY place)
)
SELECT doc_id, count(place) AS n_words, count(label) AS n_base,
       min(place) FILTER (label IS NOT NULL) AS first_word,
       max(place) FILTER (label IS NOT NULL) AS last_word,
       coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM documents LEFT JOIN labelled USING (doc_id) GROUP BY doc_id
"""
