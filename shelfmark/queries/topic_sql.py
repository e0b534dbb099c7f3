"""Reference SQL for the topic jobs."""

from shelfmark.queries.shared_sql import ACCEPTED, DECODED, FIELDS, select_latest

DECODED_MESSAGES = f"WITH {DECODED} SELECT * EXCLUDE (sent_at) FROM decoded_messages"

DELIVERY_COUNTS = f"""
WITH {ACCEPTED}
SELECT expected_count, delivered_count, least(expected_count, delivered_count) AS consumed_count,
       distinct_messages, consumed_count < expected_count AS is_short
FROM (SELECT count(*) AS expected_count FROM accepted),
     (SELECT count(*) AS delivered_count, count(DISTINCT message_id) AS distinct_messages FROM book_messages)
"""

RECONCILIATION = f"""
WITH {ACCEPTED}, {DECODED}
SELECT book_id, coalesce(sent, 0) AS expected, coalesce(arrived, 0) AS consumed,
       CASE WHEN expected = consumed THEN 'ok' WHEN consumed < expected THEN 'missing'
            WHEN expected = 0 THEN 'unexpected' ELSE 'duplicate' END AS status
FROM (SELECT book_id, count(*) AS sent FROM accepted GROUP BY ALL)
FULL JOIN (SELECT book_id, count(*) AS arrived FROM accepted_messages GROUP BY ALL) USING (book_id)
"""

OFFSET_GAPS = """
SELECT topic_partition, topic_offset + 1 AS first_missing,
       lead(topic_offset) OVER (PARTITION BY topic_partition ORDER BY topic_offset) - 1 AS last_missing,
       last_missing - topic_offset AS missing_count
FROM book_messages QUALIFY missing_count > 0
"""

UNDELIVERED = f"""
WITH {ACCEPTED}, {DECODED}
SELECT submission_id, {FIELDS}
FROM ({select_latest("accepted", "book_id", "submission_id")}) ANTI JOIN accepted_messages USING ({FIELDS})
"""
