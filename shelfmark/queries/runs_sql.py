"""Reference SQL for the end-to-end pipeline runs."""

from shelfmark.queries.shared_sql import (
    ACCEPTED,
    FIELDS,
    GOLD_DOCUMENTS,
    chunks,
    gate_checks,
    select_latest,
)

# Quarantine is a no-op if the gate passes, so retrieval always reads Gold built from valid rows.
STAGES_WITH_REPAIR = f"""
WITH {ACCEPTED},
silver AS ({select_latest("accepted", "isbn", "submission_id")}),
gold AS (
    SELECT category, language, count(*) AS number_of_books FROM silver WHERE publication_year >= 1900 GROUP BY ALL
),
{GOLD_DOCUMENTS},
amounts AS (
    SELECT (SELECT count(*) FROM accepted) AS sent, count(*) AS kept, count(*) FILTER (publication_year < 1900) AS old,
           (SELECT count(*) FROM ({chunks("gold_documents", "short_text", size=20)})) AS indexed
    FROM silver
)
SELECT attempt, stage, status, amount FROM amounts, LATERAL (VALUES
    (1, 'ingestion', if(sent > 0, 'COMPLETE', 'FAIL'), sent, true),
    (1, 'lakehouse', 'COMPLETE', kept, sent > 0),
    (1, 'quality_gate', if(old > 0, 'FAIL', 'COMPLETE'), if(old > 0, 5, 6), sent > 0),
    (2, 'repair', 'COMPLETE', old, old > 0),
    (2, 'quality_gate', 'COMPLETE', 6, old > 0),
    (if(old > 0, 2, 1), 'retrieval', if(indexed > 0, 'COMPLETE', 'FAIL'), indexed, sent > 0)
) stages(attempt, stage, status, amount, started) WHERE started
"""

REFRESHED_GOLD = f"""
WITH {ACCEPTED},
bronze AS (FROM accepted),
cleaned AS (SELECT DISTINCT {FIELDS} FROM accepted),
finals AS (
    {select_latest("book_updates", "book_id, if(book_id IS NULL, update_id, NULL)", "batch_no", "issued_at", "update_id")}
),
silver AS (
    FROM cleaned ANTI JOIN finals USING (book_id)
    UNION ALL
    SELECT {FIELDS} FROM finals LEFT JOIN (SELECT book_id FROM cleaned) USING (book_id)
),
gold AS (SELECT category, language, count(*) AS number_of_books FROM silver GROUP BY ALL),
{gate_checks()}
SELECT *, (SELECT count(*) FROM checks WHERE success)::INT AS checks_passed FROM gold
"""
