"""Reference SQL for the answer jobs that use no encoder or reranker."""

from shelfmark.queries.search_sql import FUSED
from shelfmark.queries.shared_sql import BEST_GOLD_CHUNKS
from shelfmark.queries.updates_sql import GOLD_DRIFT

PASSAGE_CITED_ANSWERS = f"""
WITH {FUSED},
cited AS (
    SELECT question_id, string_agg(passage_text, ' ' ORDER BY fused_rank) AS joined,
           list(struct_pack(document := passage_text, source := struct_pack(passage_id, book_id, category, language))
                ORDER BY fused_rank) AS listed
    FROM fused JOIN passages USING (passage_id) WHERE fused_rank <= 3 GROUP BY ALL
)
SELECT question_id, question AS query, coalesce(joined, '') AS answer, coalesce(listed, []) AS citations,
       (SELECT count(*) FROM passages) AS chunks_indexed
FROM test_questions LEFT JOIN cited USING (question_id)
"""

STALE_ANSWERS = f"""
WITH drift AS ({GOLD_DRIFT}),
gold AS (SELECT category, language, books_before AS number_of_books FROM drift WHERE books_before > 0),
{BEST_GOLD_CHUNKS}
SELECT ask_id, citation, number_of_books AS cited_books, books_after AS current_books
FROM best b JOIN drift d ON b.category IS NOT DISTINCT FROM d.category AND b.language IS NOT DISTINCT FROM d.language
WHERE difference != 0
"""
