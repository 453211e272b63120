"""Brute-force DuckDB SQL reference implementations of the `latecast.llm.queries` with exactly defined results."""

_WHITESPACE = r"\x20\x09-\x0D"
_LOWERCASE_TEXT = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

# Connected components: label each id in ``nodes`` with the smallest id reachable via the symmetric ``links`` (a, b).
_COMPONENTS_CTE = """
reach(id, other) AS (SELECT id, id FROM nodes UNION SELECT id, b FROM reach JOIN links ON other = a),
components AS (SELECT id, min(other) AS component_id, id = min(other) AS kept FROM reach GROUP BY id)
"""

LINE_DEDUP_SQL = f"""
WITH lines AS (
    SELECT doc_id, unnest(own) AS line, generate_subscripts(own, 1) AS line_no,
           regexp_replace(unnest(folded), '^[{_WHITESPACE}]+|[{_WHITESPACE}]+$', '', 'g') AS key
    FROM (SELECT doc_id, split(coalesce(text, ''), chr(10)) AS own, split({_LOWERCASE_TEXT}, chr(10)) AS folded FROM documents)
), common AS (
    SELECT key, max(doc_id) AS keeper FROM lines WHERE length(key) >= 20 GROUP BY key HAVING count(DISTINCT doc_id) >= 3
)
SELECT doc_id, count(*) AS n_lines, count(keeper) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY line_no) FILTER (keeper IS NULL), '')) AS kept_sha256
FROM lines LEFT JOIN common ON lines.key = common.key AND doc_id != keeper GROUP BY doc_id
"""

PASSAGE_DEDUP_SQL = f"""
WITH units AS (
    SELECT doc_id, unnest(words) AS unit, generate_subscripts(words, 1) AS place
    FROM (SELECT doc_id, regexp_extract_all(text, '[^{_WHITESPACE}]+') AS words FROM documents)
), windows AS (
    SELECT *, list(unit) OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING) AS ahead
    FROM units
), marked AS (
    SELECT *, bool_or(repeated) OVER (PARTITION BY doc_id ORDER BY place ROWS 12 PRECEDING) AS removed
    FROM (SELECT * EXCLUDE (ahead), len(ahead) = 13 AND doc_id > min(doc_id) OVER (PARTITION BY ahead) AS repeated
          FROM windows)
)
SELECT doc_id, count(unit) AS n_words, count(*) FILTER (removed) AS n_removed,
       sha256(coalesce(string_agg(unit, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM documents LEFT JOIN marked USING (doc_id) GROUP BY doc_id
"""

NEAR_DUPLICATE_COMPONENTS_SQL = f"""
WITH RECURSIVE sets AS (
    SELECT doc_id AS id,
           CASE WHEN len(words) < 2 THEN words
                ELSE list_distinct([words[place] || ' ' || words[place + 1] FOR place IN range(1, len(words))])
           END AS shingles
    FROM (SELECT doc_id, regexp_extract_all({_LOWERCASE_TEXT}, '[^{_WHITESPACE}]+') AS words FROM documents)
), nodes AS (SELECT id, len(shingles) AS n_shingles FROM sets
), members AS (SELECT id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets
), links AS MATERIALIZED (
    SELECT one.id AS a, other.id AS b FROM members one JOIN members other USING (shingle)
    GROUP BY a, b, one.size, other.size HAVING 100 * count(*) >= 80 * (one.size + other.size - count(*))
), {_COMPONENTS_CTE}
SELECT id AS doc_id, n_shingles, component_id, kept FROM nodes JOIN components USING (id)
"""

SIMILAR_EMBEDDING_COMPONENTS_SQL = f"""
WITH RECURSIVE nodes AS (SELECT vec_id AS id, embedding::DOUBLE[] AS vector FROM embeddings
), usable AS MATERIALIZED (
    FROM nodes WHERE len([x FOR x IN vector IF isfinite(x)]) = len(vector) AND len([x FOR x IN vector IF x != 0]) > 0
), links AS MATERIALIZED (
    SELECT one.id AS a, other.id AS b FROM usable one JOIN usable other ON one.id != other.id
    WHERE list_cosine_similarity(one.vector, other.vector) >= 0.95
), {_COMPONENTS_CTE}
SELECT id AS vec_id, (SELECT count(*) FROM links WHERE a = id) AS n_links, component_id, kept FROM components
"""
