"""Brute-force reference implementations of the exact corpus queries, in DuckDB SQL."""

import string

_LOWERED = f"translate(coalesce(text, ''), '{string.ascii_uppercase}', '{string.ascii_lowercase}')"
_WORDS = rf"regexp_extract_all({_LOWERED}, '[^\x20\x09-\x0D]+')"
_BARE_WORDS = rf"regexp_extract_all({_LOWERED}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"

# Covers all `language_model_scores` columns except the trained model's output. The empty string is the end token.
UNIGRAM_SCORES = f"""
WITH tokens AS (SELECT doc_id, held_out, unnest(list_append({_WORDS}, '')) AS token FROM documents),
counts AS (SELECT token, count(*) AS c FROM tokens WHERE NOT held_out GROUP BY ALL),
totals AS (SELECT sum(c)::BIGINT AS train_tokens, count(*) AS v FROM counts)
SELECT doc_id, held_out, train_tokens, count(*) AS n_tokens, count(c) AS n_known,
       sum(log10((coalesce(c, 0) + 0.5) / (train_tokens + 0.5 * (v + 1)))) AS base_score
FROM tokens LEFT JOIN counts USING (token), totals GROUP BY ALL
"""

NEAR_DUPLICATE_GROUPS = f"""
WITH RECURSIVE shingles AS (
    SELECT DISTINCT doc_id, array_to_string(words[first : first + 2], ' ') AS shingle
    FROM (SELECT *, unnest(range(1, greatest(len(words) - 1, 2))) AS first
          FROM (SELECT doc_id, {_WORDS} AS words FROM documents) WHERE len(words) > 0)
),
sizes AS (SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY ALL),
pairs AS (
    SELECT one.doc_id AS a, other.doc_id AS b, count(*) AS common
    FROM shingles one JOIN shingles other USING (shingle) GROUP BY ALL
),
links AS MATERIALIZED (
    SELECT a, b FROM pairs JOIN sizes one ON one.doc_id = a JOIN sizes other ON other.doc_id = b
    WHERE 100 * common >= 90 * (one.n_shingles + other.n_shingles - common)
),
reached AS (SELECT doc_id, doc_id AS node FROM sizes UNION SELECT doc_id, b FROM reached JOIN links ON node = a)
SELECT doc_id, n_shingles, min(node) AS component_id FROM sizes JOIN reached USING (doc_id) GROUP BY ALL
"""

BENCHMARK_OVERLAP = f"""
WITH windows AS (
    SELECT item_id::VARCHAR AS item, least(len(words), 10) AS size, array_to_string(words[i : i + 9], ' ') AS phrase
    FROM (SELECT *, unnest(range(1, greatest(len(words) - 8, 2))) AS i
          FROM (SELECT item_id, {_BARE_WORDS} AS words FROM benchmark) WHERE len(words) > 0)
),
split AS (SELECT doc_id, {_BARE_WORDS} AS words FROM documents),
following AS (
    SELECT doc_id, i, list(word) OVER (PARTITION BY doc_id ORDER BY i ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS ten
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS i FROM split)
),
hits AS (
    SELECT doc_id, item, unnest(range(i, i + size)) AS place
    FROM (SELECT *, array_to_string(ten[:size], ' ') AS phrase FROM following, (SELECT DISTINCT size FROM windows))
    JOIN windows USING (size, phrase)
)
SELECT doc_id, n_words, count(DISTINCT place) AS n_hit, count(DISTINCT item) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256, n_hit > 0 AS contaminated
FROM (SELECT doc_id, len(words) AS n_words FROM split) LEFT JOIN hits USING (doc_id) GROUP BY doc_id, n_words
"""

NEAREST_EMBEDDINGS = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(1024 * x::DOUBLE)) AS vector FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
),
scores AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_dot_product(q.vector, c.vector)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id != c.vec_id WHERE q.vec_id % 100 = 0
)
SELECT *, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank
FROM scores QUALIFY rank <= 10
"""

TEXTS_WITHOUT_BOILERPLATE = """
WITH lines AS (
    SELECT *, trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13)) AS bare
    FROM (SELECT doc_id, source, unnest(parts) AS line, generate_subscripts(parts, 1) AS place
          FROM (SELECT *, string_split(text, chr(10)) AS parts FROM documents))
),
boilerplate AS (
    SELECT source, bare, true AS goes
    FROM lines JOIN (SELECT source, count(*) AS pages FROM documents GROUP BY ALL) USING (source)
    WHERE bare != '' GROUP BY source, bare, pages
    HAVING count(DISTINCT doc_id) >= 5 AND 100 * count(DISTINCT doc_id) > pages
),
cleaned AS (
    SELECT doc_id, coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (goes IS NULL), '') AS text,
           count(*) AS n_lines, count(goes) AS n_dropped
    FROM lines LEFT JOIN boilerplate USING (source, bare) GROUP BY doc_id
)
SELECT doc_id, source, cleaned.text, coalesce(n_lines, 0) AS n_lines, coalesce(n_dropped, 0) AS n_dropped
FROM documents LEFT JOIN cleaned USING (doc_id)
"""
