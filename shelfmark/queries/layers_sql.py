"""Reference SQL for the jobs that build and inspect the layers."""

from shelfmark.queries.shared_sql import (
    ACCEPTED,
    FIELDS,
    LANDED_LAYERS,
    TYPED_FIELDS,
    select_latest,
)

REBUILT_GOLD = f"""
WITH {ACCEPTED}, silver AS ({select_latest("accepted", "isbn", "submission_id")})
SELECT category, language, count(*) AS number_of_books,
       (SELECT count(*) FROM accepted) AS bronze_count, (SELECT count(*) FROM silver) AS silver_count
FROM silver GROUP BY category, language
"""

BRONZE_PREVIEW = f"""
SELECT record_id, {FIELDS}, ingestion_time, count(*) OVER () AS total_rows FROM landed_books ORDER BY record_id LIMIT 5
"""

DISTINCT_RECORDS = f"""
SELECT {TYPED_FIELDS}, ingestion_time
FROM (SELECT {FIELDS}, max(ingestion_time) AS ingestion_time FROM landed_books GROUP BY ALL)
"""

LATEST_PER_ISBN = f"""
WITH counted AS (SELECT *, count(DISTINCT record_id) OVER (PARTITION BY isbn) AS versions FROM landed_books)
SELECT record_id, {TYPED_FIELDS}, ingestion_time, versions
FROM ({select_latest("counted", "isbn", "ingestion_time", "record_id")})
"""

LISTED_GOLD = f"""
WITH {LANDED_LAYERS}
SELECT *, row_number() OVER (ORDER BY category NULLS FIRST, language NULLS FIRST) - 1 AS position FROM gold
"""

LAYER_SIZES = f"""
WITH landed_by AS (
    SELECT upto, isbn, category, language, ingestion_time, record_id, count(*) OVER (PARTITION BY upto) AS bronze_count
    FROM (SELECT DISTINCT load_no AS upto FROM landed_books) JOIN landed_books ON load_no <= upto
)
SELECT upto AS load_no, bronze_count, count(*) AS silver_count, count(DISTINCT [category, language]) AS gold_count,
       silver_count <= bronze_count AND gold_count > 0 AS invariants_hold
FROM ({select_latest("landed_by", "upto, isbn", "ingestion_time", "record_id")}) GROUP BY upto, bronze_count
"""

ISBN_CONFLICTS = f"""
WITH {LANDED_LAYERS}
SELECT isbn, count(DISTINCT book_id) AS book_count, count(DISTINCT publisher_name) AS publisher_count,
       last(book_id ORDER BY ingestion_time, record_id) AS kept_book_id,
       count(DISTINCT book_id) FILTER (kept IS NULL) AS books_lost
FROM landed_books LEFT JOIN (SELECT DISTINCT book_id, true AS kept FROM silver) USING (book_id)
WHERE isbn IS NOT NULL GROUP BY isbn HAVING book_count > 1
"""
