"""Brute-force DuckDB reference implementations of the corpus queries expressible in SQL, used by the tests."""


def _words(pattern: str) -> str:
    lowered = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
    return f"regexp_extract_all({lowered}, '{pattern}')"


def _word_windows_sql(count: int) -> str:
    """Build SQL for a sliding window of up to `count` words starting at each word position in `texts`."""
    return f"""
    SELECT doc_id, place, list(word) OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND {count - 1} FOLLOWING) AS ahead
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts)"""


_ALPHANUMERIC_WORDS = _words(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
_SPACED_WORDS = _words(r"[^\x20\x09-\x0D]+")

BENCHMARK_CONTAMINATION = f"""
WITH items AS (SELECT item_id::VARCHAR AS item, {_ALPHANUMERIC_WORDS} AS words FROM benchmark),
sized AS (SELECT *, least(10, len(words)) AS size FROM items WHERE len(words) > 0),
windows AS (
    SELECT item, size, array_to_string(words[place:place + size - 1], ' ') AS run
    FROM (SELECT *, unnest(range(1, len(words) - size + 2)) AS place FROM sized)),
texts AS (SELECT doc_id, {_ALPHANUMERIC_WORDS} AS words FROM documents),
runs AS (
    SELECT doc_id, place, size, array_to_string(ahead[1:size], ' ') AS run
    FROM ({_word_windows_sql(10)}), (SELECT DISTINCT size FROM sized)),
hits AS (
    SELECT doc_id, item, unnest(range(place, place + size)) AS word FROM runs JOIN windows USING (run, size)),
found AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit, list_sort(list(DISTINCT item)) AS items
    FROM hits GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, coalesce(found.n_hit, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
    sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256, items IS NOT NULL AS contaminated
FROM texts LEFT JOIN found USING (doc_id)
"""

NEAREST_EMBEDDINGS = """
WITH vectors AS (
    SELECT vec_id, embedding::DOUBLE[] AS v FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
        AND len([x FOR x IN embedding IF x <> 0]) > 0),
pairs AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.v, c.v) AS score
    FROM vectors q JOIN vectors c ON len(q.v) = len(c.v) AND q.vec_id <> c.vec_id
    WHERE q.vec_id % 20 = 0)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank,
    vec_id, score
FROM pairs QUALIFY rank <= 20
"""

NEAR_DUPLICATE_DOCUMENTS = f"""
WITH RECURSIVE texts AS (SELECT doc_id, {_SPACED_WORDS} AS words FROM documents),
shingles AS (
    SELECT DISTINCT doc_id, array_to_string(ahead, ' ') AS shingle
    FROM ({_word_windows_sql(5)}) WHERE len(ahead) = 5 OR place = 1),
sizes AS (SELECT doc_id, count(shingle) AS size FROM texts LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
common AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS n
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL),
links AS MATERIALIZED (
    SELECT one, other FROM common JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * n >= 75 * (a.size + b.size - n)),
reach AS (
    SELECT doc_id, doc_id AS reached FROM texts
    UNION SELECT doc_id, other FROM reach JOIN links ON one = reached)
SELECT doc_id, size AS n_shingles, min(reached) AS component_id, doc_id = min(reached) AS kept
FROM reach JOIN sizes USING (doc_id) GROUP BY doc_id, size
"""
