"""Tests for run logging and the lineage reports that have no reference SQL."""

import json
import math
from datetime import datetime
from random import Random

import pytest

from shelfmark.operators.lineage import (
    estimate_duration_quantiles,
    explode_facets,
    summarize_runs,
    to_run_event_json,
)
from shelfmark.queries.lineage import approx_stage_durations, run_event_export
from shelfmark.queries.lineage_sql import PAIRED_RUNS
from shelfmark.sources.run_log import RunLog
from tests.odd_tables import EDGE_CASE_TABLES
from tests.support import at, make_df, collect_sorted_rows, run_sql


def make_event(
    event_id: int, run_id: str, event_type: str, minutes: float, **overrides
) -> dict:
    identifiers = {"event_id": event_id, "run_id": run_id, "job_name": "ingestion"}
    return identifiers | {
        "event_type": event_type,
        "event_time": at(minutes),
        **overrides,
    }


def test_stage_emits_start_and_terminal_events(folder):
    log = RunLog(folder)
    with log.stage("ingestion") as run:
        run.facets["recordCount"] = 95
    with pytest.raises(ZeroDivisionError), log.stage("lakehouse"):
        raise ZeroDivisionError("nothing to share")

    assert collect_sorted_rows(
        summarize_runs(log.events()), "job_name", "status", "event_count"
    ) == [
        ("ingestion", "COMPLETE", 2),
        ("lakehouse", "FAIL", 2),
    ]
    assert collect_sorted_rows(
        explode_facets(log.events()), "facet", "facet_value", "facet_number"
    ) == [
        ("reason", "nothing to share", None),
        ("recordCount", "95", 95),
    ]


def test_status_uses_latest_terminal_event_and_prefers_fail_on_tie(spark):
    timeline = [
        ("retried", "START", 0),
        ("retried", "FAIL", 1),
        ("retried", "COMPLETE", 2),
        ("tied", "COMPLETE", 1),
        ("tied", "FAIL", 1),
        ("open", "START", 0),
        ("backwards", "START", 1),
        ("backwards", "COMPLETE", 0),
        ("ignored", "RUNNING", 0),
    ]
    events_df = make_df(
        spark,
        (make_event(event_id, *row) for event_id, row in enumerate(timeline)),
        "run_events",
    )
    assert collect_sorted_rows(
        summarize_runs(events_df), "run_id", "status", "duration_us"
    ) == [
        ("backwards", "COMPLETE", -60_000_000),
        ("open", "OPEN", None),
        ("retried", "COMPLETE", 120_000_000),
        ("tied", "FAIL", None),
    ]


def test_only_json_integers_become_facet_numbers(spark):
    facets = '{"a": 1, "a": -2, "b": "3", "c": 4.0, "d": null, "e": 9223372036854775808, "": [1]}'
    events_df = make_df(
        spark, [make_event(1, "run", "COMPLETE", 0, facets=facets)] * 2, "run_events"
    )
    assert collect_sorted_rows(
        explode_facets(events_df), "facet", "facet_value", "facet_number"
    ) == [
        ("", "[1]", None),
        ("a", "-2", -2),
        ("b", "3", None),
        ("c", "4.0", None),
        ("d", None, None),
        ("e", "9223372036854775808", None),
    ]


def assert_quantiles(row: tuple, durations: list[int]) -> None:
    _, run_count, *estimates = row
    durations = sorted(durations)
    assert run_count == len(durations)
    for quantile, estimate in zip((0.5, 0.95, 0.99), estimates, strict=True):
        min_rank = math.floor((quantile - 0.005) * run_count)
        max_rank = math.ceil((quantile + 0.005) * run_count)
        assert estimate in durations[max(min_rank, 1) - 1 : max_rank]


def test_quantiles_within_tolerance_for_edge_case_runs(spark, odd_dir):
    runs = run_sql(
        f"FROM ({PAIRED_RUNS}) WHERE status = 'COMPLETE' AND duration_us >= 0", odd_dir
    ).to_pylist()
    actual = collect_sorted_rows(approx_stage_durations(spark, odd_dir))
    assert {row[0] for row in actual} == {run["job_name"] for run in runs}
    for row in actual:
        assert_quantiles(
            row, [run["duration_us"] for run in runs if run["job_name"] == row[0]]
        )


def test_quantiles_within_tolerance_when_runs_exceed_sketch_capacity(spark):
    durations_minutes = Random(3).sample(range(10**6), 30_000)
    events = [
        make_event(0, str(n), event_type, is_terminal * duration)
        for n, duration in enumerate(durations_minutes)
        for is_terminal, event_type in enumerate(["START", "COMPLETE"])
    ]
    (actual,) = collect_sorted_rows(
        estimate_duration_quantiles(make_df(spark, events, "run_events"))
    )
    assert_quantiles(actual, [duration * 60_000_000 for duration in durations_minutes])


def test_each_event_is_exported_once_and_round_trips(spark, odd_dir):
    events_by_id = {row["event_id"]: row for row in EDGE_CASE_TABLES["run_events"]}
    exported = collect_sorted_rows(run_event_export(spark, odd_dir))
    assert [event_id for event_id, _ in exported] == sorted(events_by_id)
    for event_id, payload in exported:
        actual = json.loads(payload)
        source = events_by_id[event_id]
        assert (
            datetime.fromisoformat(actual["eventTime"]).replace(tzinfo=None)
            == source["event_time"]
        )
        assert actual["job"] == {
            "namespace": source["job_namespace"],
            "name": source["job_name"],
        }
        assert (actual["eventType"], actual["run"]["runId"]) == (
            source["event_type"],
            source["run_id"],
        )


def test_export_preserves_facet_types_and_includes_schema_urls(spark):
    facets = {
        "gold": 14,
        "share": 0.5,
        "reason": "14",
        "passed": True,
        "parts": [1, None],
    }
    raw_facets = [json.dumps(facets, indent=1), "{}", '{"cut": ']
    events = [
        make_event(n, "run", "COMPLETE", 0, facets=text, producer="site")
        for n, text in enumerate(raw_facets)
    ]
    payloads = [
        payload
        for _, payload in collect_sorted_rows(
            to_run_event_json(make_df(spark, events, "run_events"))
        )
    ]
    populated, empty, truncated = map(json.loads, payloads)
    metrics = populated["run"]["facets"]["metrics"]
    assert populated["schemaURL"].endswith("RunEvent") and metrics.pop(
        "_schemaURL"
    ).endswith("RunFacet")
    assert metrics == facets | {"_producer": "site"} and "\n" not in payloads[0]
    assert empty["run"] == truncated["run"] == {"runId": "run", "facets": {}}
