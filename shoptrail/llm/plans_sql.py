"""Brute-force DuckDB SQL reference queries for some of the plans, intended for small tables."""

_WORDS_EXPR = r"""regexp_extract_all(
    translate({}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
)"""

_REACHABLE_CTE = """reachable(id, root) AS (
    SELECT id, id FROM items
    UNION SELECT links.one, root FROM reachable JOIN links ON links.other = reachable.id
), components AS (SELECT id, min(root) AS component_id FROM reachable GROUP BY id)"""

_JACCARD_EDGES_CTE = """elements AS (
    SELECT id, len(members) AS size, unnest(members) AS element FROM items
), links AS (
    SELECT a.id AS one, b.id AS other
    FROM elements a JOIN elements b ON a.element = b.element AND a.id <> b.id
        AND 5 * a.size >= 4 * b.size AND 5 * b.size >= 4 * a.size
    GROUP BY a.id, b.id, a.size, b.size
    HAVING 5 * count(*) >= 4 * (a.size + b.size - count(*))
)"""

EMBEDDING_GROUPS = f"""
WITH RECURSIVE items AS (
    SELECT vec_id AS id, label, embedding::DOUBLE[] AS vector FROM embeddings
), usable AS MATERIALIZED (
    FROM items WHERE list_bool_and([coalesce(isfinite(x), false) FOR x IN vector])
        AND list_bool_or([x <> 0 FOR x IN vector])
), links AS (
    SELECT a.id AS one, b.id AS other FROM usable a JOIN usable b USING (label)
    WHERE a.id <> b.id AND list_cosine_similarity(a.vector, b.vector) >= 0.93
), {_REACHABLE_CTE}
SELECT id AS vec_id, (SELECT count(*) FROM links WHERE one = id) AS n_links, component_id,
    id = component_id AS kept
FROM components
"""

NEAR_DUPLICATE_GROUPS = f"""
WITH RECURSIVE worded AS (
    SELECT doc_id AS id, {_WORDS_EXPR.format("coalesce(text, '')")} AS words FROM documents
), items AS (
    SELECT id, if(len(words) < 2, words, list_distinct(
        [pair[1] || ' ' || pair[2] FOR pair IN list_zip(words, words[2:], true)]
    )) AS members
    FROM worded
), {_JACCARD_EDGES_CTE}, {_REACHABLE_CTE}
SELECT id AS doc_id, len(members) AS n_shingles, component_id, id = component_id AS kept
FROM items JOIN components USING (id)
"""

DEDUPLICATED_LINES = f"""
WITH lines AS (
    SELECT doc_id, unnest(parts) AS line, (generate_subscripts(parts, 1) - 1)::INTEGER AS place
    FROM (SELECT doc_id, coalesce(string_split(text, chr(10)), [NULL]) AS parts FROM documents)
), items AS (
    SELECT *, row_number() OVER (ORDER BY doc_id, place) AS id,
        list_distinct({_WORDS_EXPR.format("line")}) AS members
    FROM lines
), {_JACCARD_EDGES_CTE}, judged AS (
    SELECT *, id IN (SELECT one FROM links WHERE other < one) AS goes FROM items
)
SELECT doc_id,
    if(count(line) > 0, coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT goes), ''),
        NULL) AS text,
    coalesce(list(place ORDER BY place) FILTER (goes), []) AS removed_lines,
    count_if(goes)::INTEGER AS n_removed
FROM judged GROUP BY doc_id
"""

NEAREST_EMBEDDINGS = """
WITH steps AS MATERIALIZED (
    SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS vector FROM embeddings
    WHERE list_bool_and([coalesce(isfinite(x), false) FOR x IN embedding])
), scored AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_dot_product(q.vector, c.vector)::BIGINT AS score
    FROM steps q JOIN steps c ON q.vec_id <> c.vec_id WHERE q.vec_id % 50 = 0
)
SELECT query_id,
    (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INTEGER AS rank,
    vec_id, score
FROM scored QUALIFY rank <= 5
"""
