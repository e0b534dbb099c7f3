"""Reports over lineage events. All tolerate duplicate, late, missing and conflicting events."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    explode,
    expr,
    format_string,
    isnotnull,
    isnull,
    lit,
    percentile_approx,
    regexp_extract,
    size,
    struct,
    to_json,
    translate,
    when,
)

from shelfmark.functions.json_text import parse_json_object, member_integer, member_text
from shelfmark.functions.times import (
    MICROS_PER_SECOND,
    micros_between,
    format_timestamp,
)
from shelfmark.schemas import (
    EVENT_TYPES,
    INGESTION,
    LAKEHOUSE,
    QUALITY_GATE,
    RETRIEVAL,
    STAGES,
)

# The relative rank error of approximate quantiles is at most 1 / accuracy.
_QUANTILE_ACCURACY = 10_000

# Base URL of the schema definitions in the OpenLineage specification.
_OPENLINEAGE = "https://openlineage.io/spec/2-0-2/OpenLineage.json#/$defs"


def aggregate_run_states(
    events: DataFrame, *extra_aggs: Column, keep_other_types: bool = False
) -> DataFrame:
    """Return each run's earliest start, latest end, status and duration, plus ``extra_aggs``.

    FAIL takes precedence when end times tie. Only minima and maxima are tracked, so streaming state
    has a fixed size per run. With ``keep_other_types``, events of unknown types are included in
    ``extra_aggs``; a run with only such events gets a null ``job_name``.
    """
    is_known_type = col("event_type").isin(*EVENT_TYPES)
    runs = (
        (events if keep_other_types else events.filter(is_known_type))
        .groupBy("run_id")
        .agg(
            F.min(when(is_known_type, col("job_name"))).alias("job_name"),
            expr("min(IF(event_type = 'START', event_time, NULL)) AS started_at"),
            expr(
                "max(IF(event_type IN ('COMPLETE', 'FAIL'), event_time, NULL)) AS ended_at"
            ),
            expr("max(IF(event_type = 'FAIL', event_time, NULL)) AS failed_at"),
            *extra_aggs,
        )
    )
    status = "CASE WHEN ended_at IS NULL THEN 'OPEN' WHEN failed_at = ended_at THEN 'FAIL' ELSE 'COMPLETE' END"
    duration = micros_between(col("started_at"), col("ended_at"))
    return runs.withColumns({"status": expr(status), "duration_us": duration}).drop(
        "failed_at"
    )


def summarize_runs(events: DataFrame) -> DataFrame:
    """Return each run's state from `aggregate_run_states` with its distinct event count."""
    return aggregate_run_states(
        events, count_distinct("event_id").alias("event_count")
    ).select(
        "run_id",
        "job_name",
        "started_at",
        "ended_at",
        "status",
        "duration_us",
        "event_count",
    )


def run_alert(as_of: Column, timeout_minutes: int) -> Column:
    """Return the alert type for an `aggregate_run_states` row at time ``as_of``, or null if it is healthy."""
    timeout_us = timeout_minutes * 60 * MICROS_PER_SECOND
    return (
        when(expr("status = 'FAIL'"), "failed")
        .when(isnull("started_at"), "no_start")
        .when(
            isnull("ended_at")
            & (micros_between(col("started_at"), as_of) > timeout_us),
            "hanging",
        )
        .when(col("duration_us") > timeout_us, "slow")
    )


def compute_daily_reliability(events: DataFrame) -> DataFrame:
    """Compute run counts by status and the duration of successful runs, per stage and day."""
    seconds = f"IF(status = 'COMPLETE' AND duration_us >= 0, duration_us / {MICROS_PER_SECOND}, NULL)"
    return (
        aggregate_run_states(events)
        .groupBy("job_name", expr("date(coalesce(started_at, ended_at)) AS run_day"))
        .agg(
            count("*").alias("runs"),
            expr("count_if(status = 'COMPLETE') AS completed"),
            expr("count_if(status = 'FAIL') AS failed"),
            expr("count_if(status = 'OPEN') AS still_open"),
            expr(
                "try_divide(count_if(status = 'FAIL'), count_if(status != 'OPEN')) AS failure_share"
            ),
            expr(f"avg({seconds}) AS mean_seconds"),
            expr(f"max({seconds}) AS max_seconds"),
        )
    )


def estimate_duration_quantiles(events: DataFrame) -> DataFrame:
    """Compute the approximate p50, p95 and p99 duration of each stage's successful runs."""
    quantiles = percentile_approx("duration_us", [0.5, 0.95, 0.99], _QUANTILE_ACCURACY)
    return (
        aggregate_run_states(events)
        .filter("status = 'COMPLETE' AND duration_us >= 0")
        .groupBy("job_name")
        .agg(count("*").alias("runs"), quantiles.alias("q"))
        .selectExpr(
            "job_name", "runs", "q[0] AS p50_us", "q[1] AS p95_us", "q[2] AS p99_us"
        )
    )


def explode_facets(events: DataFrame) -> DataFrame:
    """Return one row per event and facet, with its value as a string and, for integers, as a number."""
    with_facets = events.filter("facets IS NOT NULL").select(
        "event_id", "run_id", "job_name", "event_type", "facets"
    )
    members, facet = col("members"), col("facet")
    return (
        with_facets.distinct()
        .withColumn("members", parse_json_object(col("facets"), with_literals=True))
        .withColumn("facet", explode(array_distinct("members.names")))
        .select(
            "event_id",
            "facet",
            "run_id",
            "job_name",
            "event_type",
            member_text(members, facet).alias("facet_value"),
            member_integer(members, facet, "bigint").alias("facet_number"),
        )
    )


def find_restart_points(events: DataFrame) -> DataFrame:
    """Find each flow's first incomplete stage, and flag retrieval that started before the quality gate passed."""

    def event_time_sql(agg_func: str, stage: str, event_type: str) -> str:
        return f"{agg_func}(IF(job_name = '{stage}' AND event_type = '{event_type}', event_time, NULL))"

    def stage_complete_sql(stage: str) -> str:
        started, completed, failed = (
            event_time_sql("max", stage, event_type) for event_type in EVENT_TYPES
        )
        return f"{completed} IS NOT NULL AND ({started} > {completed} OR {failed} >= {completed}) IS NOT TRUE"

    is_stage_event = (
        isnotnull("flow_id")
        & col("job_name").isin(*STAGES)
        & col("event_type").isin(*EVENT_TYPES)
    )
    flows = (
        events.filter(is_stage_event)
        .groupBy("flow_id")
        .agg(
            *(expr(stage_complete_sql(stage)).alias(stage) for stage in STAGES),
            count_distinct("run_id").alias("attempts"),
            expr(event_time_sql("min", RETRIEVAL, "START")).alias("first_retrieval"),
            expr(event_time_sql("min", QUALITY_GATE, "COMPLETE")).alias("first_pass"),
        )
    )
    return flows.select(
        "flow_id",
        expr(" + ".join(f"int({stage})" for stage in STAGES)).alias("stages_done"),
        coalesce(*(when(~col(stage), stage) for stage in STAGES)).alias("resume_at"),
        "attempts",
        expr(
            "first_retrieval IS NOT NULL AND (first_pass <= first_retrieval) IS NOT TRUE AS gate_bypassed"
        ),
    )


def audit_flow_counts(events: DataFrame) -> DataFrame:
    """Reconcile the latest record counts reported by the ingestion and lakehouse jobs of each flow."""

    def get_latest_facets(job: str) -> Column:
        return expr(
            f"max_by(facets, IF(job_name = '{job}', struct(event_time, event_id), NULL)) AS {job}"
        )

    def extract_count(job: str, facet: str) -> Column:
        return member_integer(col(job), facet, "bigint")

    jobs = (INGESTION, LAKEHOUSE)
    completions = events.filter("flow_id IS NOT NULL AND event_type = 'COMPLETE'")
    flows = (
        completions.filter(col("job_name").isin(*jobs))
        .groupBy("flow_id")
        .agg(*map(get_latest_facets, jobs))
    )
    for job in jobs:
        flows = flows.withColumn(job, parse_json_object(col(job), with_literals=True))
    return flows.select(
        "flow_id",
        extract_count(INGESTION, "recordCount").alias("published"),
        *(
            extract_count(LAKEHOUSE, layer).alias(f"{layer}_count")
            for layer in ("bronze", "silver", "gold")
        ),
    ).selectExpr(
        "*",
        """CASE WHEN published IS NULL OR bronze_count IS NULL OR silver_count IS NULL OR gold_count IS NULL
                     THEN 'incomplete'
                WHEN silver_count > bronze_count THEN 'silver_exceeds_bronze'
                WHEN gold_count = 0 THEN 'gold_empty'
                WHEN published != bronze_count THEN 'count_mismatch'
                ELSE 'ok' END AS verdict""",
    )


def to_run_event_json(events: DataFrame) -> DataFrame:
    """Serialize each distinct event as OpenLineage RunEvent JSON in a ``run_event`` column."""
    distinct_events = events.drop("flow_id", "gate_file").distinct()

    def strip_braces(json: Column) -> Column:
        return regexp_extract(json, r"(?s)\A\s*\{(.*)\}\s*\z", 1)

    envelope = struct(
        col("event_type").alias("eventType"),
        concat(
            translate(format_timestamp(col("event_time")), " ", "T"), lit("+00:00")
        ).alias("eventTime"),
        expr("struct(job_namespace AS namespace, job_name AS name) AS job"),
        "producer",
        lit(f"{_OPENLINEAGE}/RunEvent").alias("schemaURL"),
    )
    # Malformed facets are omitted. Valid ones are copied verbatim, so every value keeps its JSON type.
    metadata = struct(
        col("producer").alias("_producer"),
        lit(f"{_OPENLINEAGE}/RunFacet").alias("_schemaURL"),
    )
    raw_facets = strip_braces(translate("facets", "\r\n", "  "))
    metrics = format_string(
        '"metrics":{%s,%s}', raw_facets, strip_braces(to_json(metadata))
    )
    run_event = format_string(
        '{%s,"run":{%s,"facets":{%s}}}',
        strip_braces(to_json(envelope)),
        strip_braces(to_json(struct(col("run_id").alias("runId")))),
        when(size("members.names") > 0, metrics).otherwise(""),
    )
    parsed = distinct_events.withColumn("members", parse_json_object(col("facets")))
    return parsed.select("event_id", run_event.alias("run_event"))
