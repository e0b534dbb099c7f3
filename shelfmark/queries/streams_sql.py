"""Reference SQL for the output of the streaming jobs after all input has been processed."""

from shelfmark.queries.shared_sql import (
    ACCEPTED,
    BEST_GOLD_CHUNKS,
    CURRENT_TEXTS,
    DECODED,
    LANDED_LAYERS,
    RULE_EVALUATIONS,
    RUNS,
    INITIAL_BOOKS,
    TYPED_FIELDS,
    chunks,
    parse_integer,
    select_latest,
)

ROUTES = f"""
WITH {DECODED}
SELECT message_id, 'bronze' AS route, '' AS reason, book_id, isbn FROM accepted_messages
UNION ALL
SELECT message_id, 'rejected', if(decoded, array_to_string(failed, ','), 'not_json'), NULL, NULL
FROM judged_messages WHERE NOT ok
"""

GOLD_FROM_TOPIC = f"""
WITH {DECODED}
SELECT category, language, count(*) AS number_of_books
FROM ({select_latest("accepted_messages", "book_id", "sent_at", "message_id")}) GROUP BY ALL
"""

SILVER_BY_ISSUE_TIME = f"""
WITH {INITIAL_BOOKS},
winners AS ({select_latest("book_updates WHERE book_id IS NOT NULL", "book_id", "issued_at", "update_id")})
SELECT {TYPED_FIELDS}, update_id FROM winners
UNION ALL
SELECT {TYPED_FIELDS}, NULL FROM starting ANTI JOIN winners USING (book_id)
"""

DISTINCT_MESSAGES = """
SELECT first(message_id ORDER BY sent_at, message_id) AS message_id, sender, min(sent_at) AS first_sent_at,
       max(sent_at) AS last_sent_at, count(DISTINCT message_id) AS sends, count(*) AS deliveries
FROM book_messages GROUP BY sender, payload
"""

HOURLY_INTAKE = f"""
WITH {DECODED}
SELECT date_trunc('hour', sent_at) AS hour_start, count(*) AS messages, count(*) FILTER (ok) AS accepted,
       count(*) FILTER (decoded AND NOT ok) AS rejected, count(*) FILTER (NOT decoded) AS undecoded
FROM judged_messages GROUP BY ALL
"""

DELIVERY_MATCHES = f"""
WITH {ACCEPTED}, {DECODED},
sent AS (SELECT message_id, sent_at, {parse_integer("book_id", "BIGINT")} AS book FROM decoded_messages)
SELECT submission_id, message_id IS NOT NULL AS delivered, message_id,
       epoch_us(sent_at) - epoch_us(received_at) AS delay_us
FROM accepted LEFT JOIN sent ON book = book_id AND sent_at BETWEEN received_at AND received_at + INTERVAL 1 HOUR
QUALIFY row_number() OVER (PARTITION BY submission_id ORDER BY sent_at, message_id) = 1
"""

DAILY_BRONZE_CHECKS = f"""
WITH {RULE_EVALUATIONS}
SELECT landing_day, rule_id, count(*) AS element_count, count(*) FILTER (broken) AS unexpected_count,
       unexpected_count = 0 AS success
FROM verdicts WHERE layer = 'bronze' GROUP BY landing_day, rule_id
"""

RUN_ALERTS = f"""
WITH {RUNS}
SELECT run_id, job_name,
       CASE WHEN status = 'FAIL' THEN 'failed' WHEN started_at IS NULL THEN 'no_start'
            WHEN ended_at IS NULL AND started_at + INTERVAL 15 MINUTE < clock THEN 'hanging'
            WHEN started_at + INTERVAL 15 MINUTE < ended_at THEN 'slow' END AS alert,
       started_at, ended_at
FROM runs, (SELECT max(event_time) AS clock FROM run_events) WHERE alert IS NOT NULL
"""

CURRENT_CHUNKS = f"""
WITH {CURRENT_TEXTS} SELECT book_id, chunk_index, chunk_id, chunk_text FROM ({chunks("current_texts")})
"""

KEYWORD_ANSWERS = f"""
WITH {LANDED_LAYERS}, {BEST_GOLD_CHUNKS}
SELECT ask_id, chunk_id, chunk_text AS retrieved_passage, score,
       'Based on the retrieved passage, the library holds ' || number_of_books || ' books in the ' || c
           || ' category, mostly in ' || l || '.' AS answer,
       citation
FROM reader_questions LEFT JOIN best USING (ask_id)
"""
