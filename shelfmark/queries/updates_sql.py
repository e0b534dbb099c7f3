"""Reference SQL for the jobs that merge into Silver."""

from shelfmark.queries.shared_sql import (
    ACCEPTED,
    FIELDS,
    INITIAL_BOOKS,
    TYPED_FIELDS,
    select_latest,
)

_BOOK_PARTITION_KEYS = "book_id, if(book_id IS NULL, update_id, NULL)"

LATEST_UPDATES = f"finals AS ({select_latest('book_updates', _BOOK_PARTITION_KEYS, 'batch_no', 'issued_at', 'update_id')})"

_MERGED = f"""
{INITIAL_BOOKS}, {LATEST_UPDATES},
merged AS (
    SELECT {TYPED_FIELDS}, update_id, if(book_id IN (SELECT book_id FROM starting), 'updated', 'inserted') AS origin
    FROM finals
    UNION ALL
    SELECT {TYPED_FIELDS}, NULL, 'kept' FROM starting ANTI JOIN finals USING (book_id)
)
"""

MERGED_SILVER = f"WITH {_MERGED} FROM merged"

BOOK_LOOKUP = f"WITH {_MERGED} SELECT * EXCLUDE (origin) FROM merged WHERE book_id = 46"

STRICTLY_MERGED_SILVER = f"""
WITH {INITIAL_BOOKS},
refused AS (SELECT batch_no FROM book_updates GROUP BY ALL HAVING count(book_id) > count(DISTINCT book_id)),
finals AS ({select_latest("book_updates ANTI JOIN refused USING (batch_no)", _BOOK_PARTITION_KEYS, "batch_no")})
SELECT {TYPED_FIELDS}, batch_no FROM finals
UNION ALL
SELECT {TYPED_FIELDS}, NULL FROM starting ANTI JOIN finals USING (book_id)
"""

MERGE_METRICS = """
WITH marked AS (
    SELECT *, coalesce(book_id IN (SELECT book_id FROM landed_books), false)
              OR batch_no > min(batch_no) OVER (PARTITION BY book_id) AS known
    FROM book_updates
),
batches AS (
    SELECT batch_no, count(*) AS source_rows, count(DISTINCT book_id) FILTER (known) AS updated,
           count(DISTINCT book_id) FILTER (NOT known) + count(*) FILTER (book_id IS NULL) AS inserted
    FROM marked GROUP BY ALL
)
SELECT *, source_rows - updated - inserted AS superseded,
       ((SELECT count(DISTINCT book_id) FROM landed_books) + sum(inserted) OVER (ORDER BY batch_no))::BIGINT
           AS rows_after
FROM batches
"""

FIELD_CHANGES = f"""
WITH {INITIAL_BOOKS},
versions AS (
    SELECT batch_no, {TYPED_FIELDS}
    FROM ({select_latest("book_updates WHERE book_id IS NOT NULL", "batch_no, book_id", "issued_at", "update_id")})
    UNION ALL
    SELECT NULL, {TYPED_FIELDS} FROM starting
),
cells AS (
    FROM (SELECT batch_no, book_id AS book, COLUMNS(* EXCLUDE (batch_no))::VARCHAR FROM versions)
    UNPIVOT INCLUDE NULLS (new_value FOR field IN ({FIELDS}))
)
SELECT batch_no, book AS book_id, field, lag(new_value) OVER w AS old_value, new_value FROM cells
WINDOW w AS (PARTITION BY book, field ORDER BY batch_no NULLS FIRST)
QUALIFY row_number() OVER w > 1 AND old_value IS DISTINCT FROM new_value
"""

GOLD_DRIFT = f"""
WITH {_MERGED}
SELECT category, language, count(*) FILTER (early) AS books_before, count(*) FILTER (NOT early) AS books_after,
       books_after - books_before AS difference
FROM (SELECT category, language, true AS early FROM starting UNION ALL SELECT category, language, false FROM merged)
GROUP BY category, language
"""

GOLD_AFTER_EACH_LOAD = f"""
WITH {INITIAL_BOOKS}, {ACCEPTED},
versions AS (
    SELECT load_no, submission_id, book_id, category, language FROM accepted
    UNION ALL BY NAME
    SELECT book_id, category, language FROM starting
),
known_by AS (
    FROM (SELECT DISTINCT load_no AS upto FROM submissions) JOIN versions ON coalesce(load_no <= upto, true)
)
SELECT upto AS load_no, category, language, count(*) AS number_of_books
FROM ({select_latest("known_by", "upto, book_id", "load_no", "submission_id")}) GROUP BY ALL
"""
