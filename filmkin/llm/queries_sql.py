"""DuckDB reference implementations of the corpus queries, where expressible in SQL."""

SEARCH_EMBEDDINGS = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
),
scored AS (
    SELECT q.vec_id AS query_id, v.vec_id, list_inner_product(q.vector, v.vector)::BIGINT AS score
    FROM vectors q JOIN vectors v ON v.vec_id != q.vec_id
    WHERE q.vec_id % 50 = 0
)
SELECT query_id,
       (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INTEGER AS rank,
       vec_id, score
FROM scored
QUALIFY rank <= 5
"""

# The scan_licenses columns that do not depend on fuzzy matching.
EXACT_LICENSE_PLACES = r"""
WITH split AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents
),
numbered AS (SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM split),
ahead AS (
    SELECT doc_id, place,
           concat_ws(' ', word, lead(word, 1) OVER w, lead(word, 2) OVER w) AS three,
           lead(word, 3) OVER w AS fourth
    FROM numbered WINDOW w AS (PARTITION BY doc_id ORDER BY place)
),
places AS (
    SELECT doc_id, place, CASE
        WHEN three = 'under the mit' AND fourth = 'license' THEN 'mit'
        WHEN three = 'apache license version' AND fourth = '2' THEN 'apache-2'
        WHEN three = 'cc by nc' THEN 'cc-by-nc' END AS label
    FROM ahead
)
SELECT doc_id, any_value(len(words)) AS n_words, count(label) AS n_base,
       min(place) AS first_word, max(place) AS last_word,
       coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM split LEFT JOIN (FROM places WHERE label IS NOT NULL) found USING (doc_id)
GROUP BY doc_id
"""

GROUP_SIMILAR_DOCUMENTS = r"""
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
shingles AS MATERIALIZED (
    SELECT DISTINCT doc_id, unnest(list_transform(range(greatest(len(words) - 4, 1)),
        lambda n: array_to_string(words[n + 1:n + 5], ' '))) AS shingle
    FROM split WHERE len(words) > 0
),
sized AS (SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles),
links AS MATERIALIZED (
    SELECT a.doc_id, b.doc_id AS other FROM sized a JOIN sized b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 80 * (a.size + b.size - count(*))
),
reachable(start, doc_id) AS (
    SELECT doc_id, doc_id FROM documents
    UNION SELECT start, other FROM reachable JOIN links USING (doc_id)
)
SELECT start AS doc_id, (SELECT count(*) FROM shingles s WHERE s.doc_id = start) AS n_shingles,
       min(reachable.doc_id) AS component_id
FROM reachable GROUP BY start
"""
