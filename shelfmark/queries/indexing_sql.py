"""Reference SQL for the search indexing jobs."""

from shelfmark.queries.shared_sql import (
    CURRENT_TEXTS,
    GOLD_DOCUMENTS,
    LANDED_LAYERS,
    chunks,
    to_lowercase,
    postings,
)

_PASSAGE_INDEX = postings("passages", "passage_id", to_lowercase("passage_text"))

DOCUMENTS_OF_GOLD = f"""
WITH {LANDED_LAYERS}, {GOLD_DOCUMENTS}
SELECT 'doc_' || doc_id AS doc_id, category, language, number_of_books, short_text, long_text FROM gold_documents
"""

CHUNKS = f"SELECT doc_id, chunk_index, chunk_id, chunk_text, category, language FROM ({chunks('book_texts')})"

CHUNK_CHANGES = f"""
WITH {CURRENT_TEXTS},
first_texts AS (FROM book_texts QUALIFY row_number() OVER (PARTITION BY book_id ORDER BY written_at, doc_id) = 1)
SELECT book_id, chunk_index,
       CASE WHEN o.chunk_text IS NULL THEN 'add' WHEN n.chunk_text IS NULL THEN 'delete' ELSE 'replace' END AS action,
       o.chunk_text AS old_text, n.chunk_text AS new_text
FROM ({chunks("first_texts")}) o FULL JOIN ({chunks("current_texts")}) n USING (book_id, chunk_index)
WHERE o.chunk_text IS DISTINCT FROM n.chunk_text
"""

SHARED_CHUNKS = f"""
SELECT chunk_text, count(DISTINCT book_id) AS book_count, count(*) AS chunk_count,
       first(chunk_id ORDER BY doc_id, chunk_index) AS first_chunk_id,
       last(chunk_id ORDER BY doc_id, chunk_index) AS last_chunk_id
FROM ({chunks("book_texts")}) GROUP BY chunk_text HAVING book_count > 1
"""

TERM_STATISTICS = f"""
WITH {_PASSAGE_INDEX} SELECT term, df, occurrences, idf, floored, corpus_size, mean_length FROM terms
"""

WEIGHTED_POSTINGS = f"""
WITH {_PASSAGE_INDEX} SELECT term, passage AS passage_id, tf, passage_length, weight FROM postings
"""
