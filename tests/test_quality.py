"""Tests for data quality rules, the quality gate and its lineage events. Invalid values are synthetic."""

import json
from pathlib import Path

import pytest

from shelfmark.errors import LayerInvariantError, QualityGateError
from shelfmark.locations import Location
from shelfmark.plans.gate import (
    check_stored_layers,
    check_with_evidence,
    enforce_decision,
)
from shelfmark.plans.lakehouse import Lakehouse, LayerCounts
from shelfmark.queries.quality import (
    gated_load_promotion,
    quality_failing_rows,
    quality_gate,
    quality_rule_suite,
)
from shelfmark.sources.run_log import Run
from shelfmark.sources.tables import BatchTable
from tests.support import (
    at,
    make_df,
    collect_sorted_rows,
    make_typed_book,
    write_tables,
)


def make_landed_book(record_id: int, load_no: int = 1, **overrides) -> dict:
    return make_typed_book(
        record_id=record_id,
        load_no=load_no,
        ingestion_time=at(load_no),
        isbn=str(record_id),
        **overrides,
    )


def test_suite_supports_thousands_of_rules(spark, tmp_path):
    base_rule = {
        "layer": "bronze",
        "check_name": "small",
        "column_name": "book_id",
        "kind": "between",
    }
    rules = [base_rule | {"rule_id": n, "max_value": n} for n in range(2_500)]
    data_dir = write_tables(
        tmp_path, quality_rules=rules, landed_books=[make_landed_book(1, book_id=2_400)]
    )
    actual = collect_sorted_rows(
        quality_rule_suite(spark, data_dir), "rule_id", "unexpected_count"
    )
    assert actual == [(n, int(n < 2_400)) for n in range(2_500)]
    assert collect_sorted_rows(quality_failing_rows(spark, data_dir), "rule_ids") == [
        (list(range(2_400)),)
    ]


def test_gate_fails_when_rule_cannot_be_evaluated(spark, folder):
    layers = {"bronze": make_df(spark, [make_landed_book(1)], "landed_books")}
    with pytest.raises(QualityGateError, match="silver.language_valid"):
        check_stored_layers(Lakehouse(folder), layers, Run("quality_gate"))


@pytest.mark.parametrize(
    "language, passed, end", [("Arabic", 6, "COMPLETE"), ("French", 5, "FAIL")]
)
def test_gate_persists_decision_and_logs_run(
    spark, tmp_path, folder, language, passed, end
):
    quality_gate(
        spark,
        write_tables(
            tmp_path,
            landed_books=[make_landed_book(1), make_landed_book(2, language=language)],
        ),
        folder.uri,
    )
    lakehouse = Lakehouse(folder)
    (decision_file,) = Path(lakehouse.gate_decision.current_folder().uri).glob("*.json")
    expected = {"all_passed": passed == 6, "checks_passed": passed, "total_checks": 6}
    assert json.loads(decision_file.read_text()).items() >= expected.items()
    assert collect_sorted_rows(lakehouse.run_log.events(), "event_type") == [
        (end,),
        ("START",),
    ]
    if passed == 6:
        enforce_decision(lakehouse.gate_decision)
    else:
        with pytest.raises(
            QualityGateError, match="Quality Gate failed: 5 of 6 checks passed."
        ):
            enforce_decision(lakehouse.gate_decision)


def test_missing_gate_decision_raises(folder):
    with pytest.raises(QualityGateError, match="no gate decision"):
        enforce_decision(Lakehouse(folder).gate_decision)


def test_failed_check_reports_unexpected_value(spark):
    run = Run("quality_gate")
    silver_df = make_df(
        spark,
        [make_landed_book(1), make_landed_book(2, language="French")],
        "landed_books",
    )
    results_df = check_with_evidence("silver", silver_df, run)
    assert collect_sorted_rows(
        results_df.filter("NOT success"), "check_name", "unexpected_value"
    ) == [("language_valid", "French")]
    assert run.failed and "language_valid" in run.facets["reason"]


def test_promotion_publishes_only_passing_loads_without_duplicates(
    spark, tmp_path, folder
):
    data_dir = write_tables(
        tmp_path,
        landed_books=[
            make_landed_book(1),
            make_landed_book(2, 2),
            make_landed_book(3, 2, book_id=None),
        ],
    )
    gated_load_promotion(spark, data_dir, folder.uri)
    write_tables(tmp_path, landed_books=[make_landed_book(4, 3)])
    report_df = gated_load_promotion(spark, data_dir, folder.uri)
    assert collect_sorted_rows(report_df, "load_no", "promoted", "published_rows") == [
        (1, True, 1),
        (2, False, 0),
        (3, True, 1),
    ]
    assert collect_sorted_rows(
        BatchTable(Location(spark, folder.uri) / "published", "load_no").read(),
        "record_id",
    ) == [(1,), (4,)]


@pytest.mark.parametrize("counts", [LayerCounts(1, 2, 1), LayerCounts(2, 2, 0)])
def test_inconsistent_layer_counts_are_rejected(counts):
    with pytest.raises(LayerInvariantError):
        counts.check()
