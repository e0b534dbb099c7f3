"""Reference SQL for the lineage reports."""

from shelfmark.queries.shared_sql import RUNS, json_object, select_latest
from shelfmark.schemas import STAGES

_FACETS = f"""
facet_rows AS (
    SELECT event_id, facet, run_id, job_name, event_type, body ->> facet AS facet_value,
           if(json_type(body -> facet) IN ('BIGINT', 'UBIGINT'), try_cast(facet_value AS BIGINT), NULL) AS facet_number
    FROM (
        SELECT *, unnest(json_keys(body)) AS facet
        FROM (SELECT DISTINCT event_id, run_id, job_name, event_type, {json_object("facets")} AS body FROM run_events)
    )
)
"""

PAIRED_RUNS = f"WITH {RUNS} FROM runs"

FACETS = f"WITH {_FACETS} FROM facet_rows"

DAILY_RELIABILITY = f"""
WITH {RUNS}
SELECT job_name, coalesce(started_at, ended_at)::DATE AS run_day, count(*) AS runs,
       count(*) FILTER (status = 'COMPLETE') AS completed, count(*) FILTER (status = 'FAIL') AS failed,
       count(*) FILTER (status = 'OPEN') AS still_open, failed / nullif(completed + failed, 0) AS failure_share,
       avg(duration_us / 1e6) FILTER (status = 'COMPLETE' AND duration_us >= 0) AS mean_seconds,
       max(duration_us / 1e6) FILTER (status = 'COMPLETE' AND duration_us >= 0) AS max_seconds
FROM runs GROUP BY 1, 2
"""

RESTART_POINTS = f"""
WITH counted AS (
    FROM run_events WHERE flow_id IS NOT NULL AND job_name IN {STAGES} AND event_type IN ('START', 'COMPLETE', 'FAIL')
),
last_events AS (
    {select_latest("counted", "flow_id, job_name", "event_time", "list_position(['START', 'COMPLETE', 'FAIL'], event_type)")}
),
flows AS (SELECT flow_id, coalesce(list(job_name) FILTER (event_type = 'COMPLETE'), []) AS done
          FROM last_events GROUP BY ALL),
bypassed AS (
    SELECT flow_id FROM counted r WHERE job_name = 'retrieval' AND event_type = 'START' AND NOT EXISTS (
        FROM counted g WHERE g.flow_id = r.flow_id AND g.job_name = 'quality_gate' AND g.event_type = 'COMPLETE'
                         AND g.event_time <= r.event_time)
)
SELECT flow_id, len(done)::INT AS stages_done,
       list_filter({list(STAGES)}, lambda stage: NOT list_contains(done, stage))[1] AS resume_at,
       attempts, flow_id IN (FROM bypassed) AS gate_bypassed
FROM flows JOIN (SELECT flow_id, count(DISTINCT run_id) AS attempts FROM counted GROUP BY ALL) USING (flow_id)
"""

FLOW_COUNTS = f"""
WITH {_FACETS},
completions AS (
    FROM run_events WHERE flow_id IS NOT NULL AND event_type = 'COMPLETE' AND job_name IN ('ingestion', 'lakehouse')
),
reports AS (SELECT flow_id, event_id FROM ({select_latest("completions", "flow_id, job_name", "event_time", "event_id")}))
SELECT flow_id, max(facet_number) FILTER (job_name = 'ingestion' AND facet = 'recordCount') AS published,
       max(facet_number) FILTER (job_name = 'lakehouse' AND facet = 'bronze') AS bronze_count,
       max(facet_number) FILTER (job_name = 'lakehouse' AND facet = 'silver') AS silver_count,
       max(facet_number) FILTER (job_name = 'lakehouse' AND facet = 'gold') AS gold_count,
       CASE WHEN list_count([published, bronze_count, silver_count, gold_count]) < 4 THEN 'incomplete'
            WHEN silver_count > bronze_count THEN 'silver_exceeds_bronze' WHEN gold_count = 0 THEN 'gold_empty'
            WHEN published != bronze_count THEN 'count_mismatch' ELSE 'ok' END AS verdict
FROM reports LEFT JOIN facet_rows USING (event_id) GROUP BY flow_id
"""
