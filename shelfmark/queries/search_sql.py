"""Reference SQL for the exact search jobs, using brute-force comparison of all question-passage pairs."""

from shelfmark.queries.shared_sql import (
    CURRENT_TEXTS,
    WORD_PATTERN,
    chunks,
    keyword_scores,
    to_lowercase,
    postings,
)


def _select_valid_embeddings(table: str) -> str:
    return f"""
    SELECT *, embedding::DOUBLE[] AS vector FROM {table}
    WHERE len(embedding) = 384 AND len(list_filter(embedding, lambda x: isfinite(x))) = 384
      AND len(list_filter(embedding, lambda x: x != 0)) > 0"""


def _top_five(source: str, order_by: str) -> str:
    return f"""
    SELECT question_id, (row_number() OVER (PARTITION BY question_id ORDER BY {order_by}))::INT AS rank,
           * EXCLUDE (question_id)
    FROM {source} QUALIFY rank <= 5"""


_VECTORS = f"asked AS MATERIALIZED ({_select_valid_embeddings('test_questions')}), stored AS MATERIALIZED ({_select_valid_embeddings('passages')})"

_DENSE = f"""
{_VECTORS},
distances AS (
    SELECT question_id, passage_id,
           list_dot_product(q.vector, q.vector) + list_dot_product(p.vector, p.vector)
               - 2 * list_dot_product(q.vector, p.vector) AS distance
    FROM asked q, stored p
),
dense AS ({_top_five("distances", "round(distance, 6), passage_id")})
"""

_KEYWORD = f"""
{postings("passages", "passage_id", to_lowercase("passage_text"))}, {keyword_scores()},
scored AS (SELECT question_id, passage AS passage_id, score FROM scores),
keyword AS ({_top_five("scored", "round(score, 6) DESC, passage_id")})
"""

_FUSION = """
fused AS (
    SELECT *, (row_number() OVER (
        PARTITION BY question_id ORDER BY score DESC, dense_rank NULLS LAST, bm25_rank))::INT AS fused_rank
    FROM (
        SELECT question_id, passage_id, d.rank AS dense_rank, k.rank AS bm25_rank,
               coalesce(1 / (60 + d.rank), 0) + coalesce(1 / (60 + k.rank), 0) AS score
        FROM dense d FULL JOIN keyword k USING (question_id, passage_id)
    )
)
"""

FUSED = f"{_DENSE}, {_KEYWORD}, {_FUSION}"

BM25_RESULTS = f"WITH {_KEYWORD} FROM keyword"

DENSE_RESULTS = f"WITH {_DENSE} FROM dense"

FILTERED_DENSE_RESULTS = f"""
WITH {_VECTORS},
similarities AS (
    SELECT question_id, passage_id, list_cosine_similarity(q.vector, p.vector) AS similarity FROM asked q, stored p
    WHERE (q.category IS NULL OR q.category = p.category) AND (q.language IS NULL OR q.language = p.language)
)
{_top_five("similarities", "round(similarity, 6) DESC, passage_id")}
"""

FUSED_BY_PASSAGE = f"WITH {FUSED} FROM fused"

FUSED_WITH_SOURCES = f"""
WITH {_VECTORS},
cosines AS (
    SELECT question_id, passage_id, list_cosine_similarity(q.vector, p.vector) AS cosine FROM asked q, stored p
),
dense AS ({_top_five("cosines", "round(cosine, 6) DESC, passage_id")}), {_KEYWORD}, {_FUSION}
SELECT fused.*, passage_text, book_id, category, language FROM fused JOIN passages USING (passage_id)
"""

FUSED_BY_TEXT = f"""
WITH {_DENSE}, {postings("passages", "passage_id", "passage_text")}, {keyword_scores(text="question")},
padded AS (
    SELECT question_id, passage AS passage_id, coalesce(score, 0) AS score
    FROM (SELECT question_id, passage FROM test_questions, lengths WHERE regexp_matches(question, {WORD_PATTERN}))
    LEFT JOIN scores USING (question_id, passage)
),
listed AS (
    SELECT question_id, passage_id, rank, rank AS appearance FROM dense
    UNION ALL
    SELECT question_id, passage_id, rank, rank + 5 FROM ({_top_five("padded", "round(score, 6) DESC, passage_id")})
),
merged AS (
    SELECT question_id, passage_text, count(*)::INT AS entries, sum(1 / (59 + rank)) AS score, min(appearance) AS first
    FROM listed JOIN passages USING (passage_id) WHERE passage_text IS NOT NULL GROUP BY ALL
)
SELECT question_id,
       (row_number() OVER (PARTITION BY question_id ORDER BY round(score, 12) DESC, first))::INT AS fused_rank,
       passage_text, entries, score
FROM merged
"""

BOOK_SEARCH_RESULTS = f"""
WITH {CURRENT_TEXTS}, chunks AS ({chunks("current_texts")}),
{postings("chunks", "chunk_id", to_lowercase("chunk_text"))}, {keyword_scores()},
best_chunks AS (
    SELECT question_id, book_id, chunk_id, chunk_text, score FROM scores JOIN chunks ON passage = chunk_id
    QUALIFY row_number() OVER (PARTITION BY question_id, book_id ORDER BY round(score, 6) DESC, chunk_index) = 1
)
{_top_five("best_chunks", "round(score, 6) DESC, book_id")}
"""

SEARCH_QUALITY = f"""
WITH {FUSED},
relevant_pairs AS (
    SELECT question_id, passage_id FROM judgments SEMI JOIN test_questions USING (question_id)
    SEMI JOIN passages USING (passage_id)
    GROUP BY ALL HAVING count(*) FILTER (relevant) > count(*) FILTER (NOT relevant)
),
lists AS (
    SELECT 'dense' AS method, question_id, passage_id, rank FROM dense
    UNION ALL SELECT 'bm25', question_id, passage_id, rank FROM keyword
    UNION ALL SELECT 'hybrid', question_id, passage_id, fused_rank FROM fused WHERE fused_rank <= 5
)
SELECT method, question_id, count(*) AS relevant_count, count(rank)::INT AS hits, hits / 5 AS precision_at_5,
       hits / relevant_count AS recall_at_5, coalesce(1 / min(rank), 0) AS reciprocal_rank
FROM (SELECT *, unnest(['dense', 'bm25', 'hybrid']) AS method FROM relevant_pairs)
LEFT JOIN lists USING (method, question_id, passage_id) GROUP BY method, question_id
"""
