"""Reference SQL for the data quality jobs."""

from shelfmark.queries.shared_sql import (
    LANDED_LAYERS,
    RULE_EVALUATIONS,
    gate_checks,
    json_object,
    select_latest,
)

GATE_RESULTS = f"""
WITH {LANDED_LAYERS}, {gate_checks()}
SELECT *, (count(*) FILTER (success) OVER ())::INT AS checks_passed, 6 AS total_checks,
       bool_and(success) OVER () AS all_passed
FROM checks
"""

GATE_ENFORCEMENT_RESULTS = f"""
WITH decisions AS (
    SELECT DISTINCT event_id, run_id, gate_file, {json_object("gate_file")} AS body FROM run_events
    WHERE job_name = 'quality_gate' AND event_type = 'START'
),
members AS (
    SELECT *, (body -> 'all_passed')::VARCHAR AS verdict, (body -> 'checks_passed')::VARCHAR AS passed,
           (body -> 'total_checks')::VARCHAR AS total,
           verdict IN ('true', 'false') AND regexp_full_match(passed || total, '[-0-9]+')
               AND try_cast(passed AS INT) IS NOT NULL AND try_cast(total AS INT) IS NOT NULL AS sound
    FROM decisions
)
SELECT event_id, run_id,
       CASE WHEN gate_file IS NULL THEN 'missing' WHEN sound IS NOT TRUE THEN 'invalid'
            WHEN verdict = 'true' THEN 'passed' ELSE 'failed' END AS outcome,
       CASE outcome WHEN 'missing' THEN NULL
            WHEN 'invalid' THEN 'The quality gate result file has an invalid structure.'
            ELSE 'Quality Gate ' || outcome || ': ' || passed || ' of ' || total || ' checks passed.' END AS message,
       outcome = 'passed' AS may_proceed
FROM members
"""

LOAD_PROMOTIONS = f"""
WITH bronze AS (FROM landed_books),
silver AS ({select_latest("landed_books", "load_no, isbn", "ingestion_time", "record_id")}),
gold AS (SELECT load_no, count(*) AS number_of_books FROM silver GROUP BY load_no, category, language),
{gate_checks(by="load_no")}
SELECT load_no, (count(*) FILTER (success))::INT AS checks_passed,
       coalesce(string_agg(layer || '.' || check_name, ',' ORDER BY layer, check_name) FILTER (NOT success), '')
           AS failed_checks,
       bool_and(success) AS promoted, if(promoted, max(element_count) FILTER (layer = 'silver'), 0) AS published_rows
FROM checks GROUP BY load_no
"""

RULE_RESULTS = f"""
WITH {RULE_EVALUATIONS},
counts AS (
    SELECT rule_id, count(broken) AS element_count, count(*) FILTER (broken) AS unexpected_count
    FROM valid_rules LEFT JOIN verdicts USING (rule_id) GROUP BY ALL
)
SELECT rule_id, layer, check_name,
       CASE WHEN unexpected_count = 0 THEN 'passed' WHEN unexpected_count > 0 THEN 'failed'
            ELSE 'invalid' END AS status,
       element_count, unexpected_count
FROM quality_rules LEFT JOIN counts USING (rule_id)
"""

UNEXPECTED_VALUES = f"""
WITH {RULE_EVALUATIONS}
SELECT rule_id, (row_number() OVER (PARTITION BY rule_id ORDER BY count(*) DESC, value))::INT AS rank,
       value AS unexpected_value, count(*) AS occurrences, count(*) OVER (PARTITION BY rule_id) AS distinct_values
FROM verdicts WHERE broken GROUP BY rule_id, value QUALIFY rank <= 20
"""

FAILING_RECORDS = f"""
WITH {RULE_EVALUATIONS}
SELECT layer, record.record_id, record.book_id, record.isbn, list_sort(list(DISTINCT rule_id)) AS rule_ids,
       count(*) // count(DISTINCT rule_id) AS copies
FROM verdicts WHERE broken AND layer != 'gold' GROUP BY ALL
"""
