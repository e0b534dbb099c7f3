"""Reference SQL for the submission jobs."""

from shelfmark.queries.shared_sql import ACCEPTED, FIELDS, parse_integer
from shelfmark.schemas import BOOK_FIELDS

VALIDATION_RESULTS = f"""
WITH {ACCEPTED}
SELECT submission_id, ok AS accepted, coalesce(array_to_string(failed, ','), '') AS failed_fields FROM judged
"""

FIELD_ERRORS = f"""
WITH {ACCEPTED},
failures AS (SELECT submission_id, [{FIELDS}] AS texts, unnest(failed) AS field FROM judged),
described AS (SELECT *, texts[list_position({list(BOOK_FIELDS)}, field)] AS raw_value FROM failures)
SELECT submission_id, field,
       CASE WHEN raw_value IS NULL THEN 'missing'
            WHEN field = 'book_id' AND {parse_integer("raw_value", "BIGINT")} IS NULL THEN 'type'
            WHEN field = 'publication_year' AND {parse_integer("raw_value", "INT")} IS NULL THEN 'type'
            ELSE 'rule' END AS kind,
       raw_value,
       CASE if(kind = 'rule', field, NULL)
            WHEN 'isbn' THEN 'ISBN cannot be empty.'
            WHEN 'title' THEN 'Title cannot be empty.'
            WHEN 'language' THEN 'Language must be Arabic or English.'
            WHEN 'publication_year' THEN 'Publication year cannot be in the future.' END AS message
FROM described
"""

SUBMISSION_COUNTS = f"""
WITH {ACCEPTED}
SELECT load_no, count(*) AS submitted, count(*) FILTER (ok) AS accepted, count(*) FILTER (NOT ok) AS rejected,
       coalesce(sum(len(failed)), 0)::BIGINT AS failed_field_count, rejected / nullif(submitted, 0) AS rejected_share
FROM judged GROUP BY ROLLUP (load_no)
"""

PUBLISHER_SCORES = f"""
WITH {ACCEPTED},
totals AS (
    SELECT publisher_name, count(*) AS submitted, count(*) FILTER (NOT ok) AS rejected,
           rejected / submitted AS rejected_share,
           count(DISTINCT {parse_integer("book_id", "BIGINT")}) FILTER (ok) AS accepted_books
    FROM judged GROUP BY publisher_name
),
worst AS (
    SELECT publisher_name, field, count(*) AS failures
    FROM (SELECT publisher_name, unnest(failed) AS field FROM judged) GROUP BY publisher_name, field
    QUALIFY row_number() OVER (
        PARTITION BY publisher_name ORDER BY failures DESC, list_position({list(BOOK_FIELDS)}, field)) = 1
)
SELECT t.*, field AS worst_field, coalesce(failures, 0) AS worst_field_count
FROM totals t LEFT JOIN worst w ON t.publisher_name IS NOT DISTINCT FROM w.publisher_name
"""

RECOVERIES = f"""
WITH {ACCEPTED},
rejected AS (
    SELECT *, {parse_integer("book_id", "BIGINT")} AS book,
           CASE WHEN NOT list_contains(failed, 'book_id') THEN 'book_id'
                WHEN NOT list_has_any(failed, ['isbn', 'title']) THEN 'isbn_title' ELSE 'none' END AS matched_by
    FROM judged WHERE NOT ok
),
matches AS (
    SELECT r.submission_id, r.received_at, a.submission_id AS fixed_by, a.received_at AS fixed_at
    FROM rejected r JOIN accepted a ON r.book = a.book_id WHERE matched_by = 'book_id'
    UNION ALL
    SELECT r.submission_id, r.received_at, a.submission_id, a.received_at
    FROM rejected r JOIN accepted a USING (isbn, title) WHERE matched_by = 'isbn_title'
),
fixes AS (
    SELECT submission_id, fixed_by, (epoch_us(fixed_at) - epoch_us(received_at)) // 1000000 AS wait_seconds
    FROM matches WHERE (fixed_at, fixed_by) > (received_at, submission_id)
    QUALIFY row_number() OVER (PARTITION BY submission_id ORDER BY fixed_at, fixed_by) = 1
)
SELECT submission_id, matched_by, fixed_by, wait_seconds FROM rejected LEFT JOIN fixes USING (submission_id)
"""

ISBN_VERSIONS = f"""
WITH {ACCEPTED}
SELECT submission_id, isbn, row_number() OVER w AS version_no, lag(submission_id) OVER w AS previous_id,
       CASE WHEN previous_id IS NULL THEN 'first'
            WHEN lag(struct_pack({FIELDS})) OVER w = struct_pack({FIELDS}) THEN 'resend'
            WHEN lag(book_id) OVER w != book_id THEN 'other_book' ELSE 'revision' END AS kind,
       lead(submission_id) OVER w IS NULL AS survives
FROM accepted WINDOW w AS (PARTITION BY isbn ORDER BY submission_id)
"""
