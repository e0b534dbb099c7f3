"""Reference SQL for the jobs that operate on a single stored lakehouse."""

from shelfmark.queries.shared_sql import (
    ACCEPTED,
    FIELDS,
    INITIAL_BOOKS,
    gate_checks,
    select_latest,
)
from shelfmark.queries.updates_sql import LATEST_UPDATES, MERGED_SILVER

AUDIT_RESULTS = f"""
WITH {INITIAL_BOOKS}, bronze AS (FROM landed_books), silver AS ({MERGED_SILVER}),
gold AS (SELECT category, language, count(*) AS number_of_books FROM starting GROUP BY ALL), {gate_checks()},
gaps AS (
    SELECT sum(number_of_books) AS gap FROM (FROM gold UNION ALL SELECT category, language, -1 FROM silver)
    GROUP BY category, language
)
FROM checks UNION ALL
SELECT 'gold', 'matches_silver', count(*), count(*) FILTER (gap != 0) AS wrong, wrong = 0 FROM gaps
"""


def _gated_gold(state: str) -> str:
    return f"""(
    WITH silver AS (FROM {state}),
    gold AS (SELECT category, language, count(*) AS number_of_books FROM silver GROUP BY ALL), {gate_checks()}
    SELECT '{state}' AS state, *, (SELECT count(*) FROM checks WHERE success)::INT AS checks_passed FROM gold)"""


# Expected output of ``shared_lakehouse_run``, excluding ``answer_count``.
GOLD_BY_STATE = f"""
WITH {ACCEPTED}, bronze AS (FROM accepted), {LATEST_UPDATES},
built AS (SELECT {FIELDS} FROM ({select_latest("accepted", "isbn", "submission_id")})),
merged AS (
    FROM built ANTI JOIN finals USING (book_id)
    UNION ALL SELECT {FIELDS} FROM finals LEFT JOIN (SELECT book_id FROM built) USING (book_id)
),
repaired AS (
    FROM merged WHERE book_id IS NOT NULL
    AND (language IN ('Arabic', 'English') AND publication_year BETWEEN 1900 AND 2026) IS NOT FALSE
)
{" UNION ALL ".join(map(_gated_gold, ("built", "merged", "repaired")))}
"""

# Expected output of ``lakehouse_cleanup``, excluding the file counts.
ROW_COUNTS_BY_LAYER = f"""
WITH silver AS ({MERGED_SILVER})
SELECT 'bronze' AS layer, category, language, count(*) AS stored_rows, count(*) AS books FROM landed_books GROUP BY ALL
UNION ALL SELECT 'silver', category, language, count(*), count(*) FROM silver GROUP BY category, language
UNION ALL SELECT 'gold', category, language, 1, count(*) FROM silver GROUP BY category, language
"""
