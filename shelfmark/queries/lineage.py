"""Reports on the lineage events of the registry's runs."""

from pyspark.sql import DataFrame, SparkSession

from shelfmark.operators import lineage
from shelfmark.sources.inputs import read_input


def run_pairing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match START and terminal events by run ID to report statuses, durations and orphaned events."""
    return lineage.summarize_runs(read_input(spark, data_dir, "run_events"))


def run_facets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode event facets, such as counts and reasons, into a metrics table."""
    return lineage.explode_facets(read_input(spark, data_dir, "run_events"))


def stage_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report failure rates, unfinished run counts and successful run durations per stage and day."""
    return lineage.compute_daily_reliability(read_input(spark, data_dir, "run_events"))


def approx_stage_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail quantiles of run duration for each stage."""
    return lineage.estimate_duration_quantiles(
        read_input(spark, data_dir, "run_events")
    )


def flow_restart_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each flow's restart stage and flag flows where retrieval started without a prior quality gate pass."""
    return lineage.find_restart_points(read_input(spark, data_dir, "run_events"))


def flow_count_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile facet row counts to detect record loss before Bronze and layer invariant violations."""
    return lineage.audit_flow_counts(read_input(spark, data_dir, "run_events"))


def run_event_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each distinct run event as nested JSON for export to a lineage collector."""
    return lineage.to_run_event_json(read_input(spark, data_dir, "run_events"))
