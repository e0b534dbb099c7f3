"""End-to-end pipeline runs, from submissions to validated tables and answers."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from shelfmark.operators.contract import BOOK_CONTRACT, Contract
from shelfmark.operators.quality import GATE_RULES, Rule
from shelfmark.plans.flows import StagedPipeline, refresh_with_updates
from shelfmark.plans.lakehouse import Lakehouse
from shelfmark.plans.retrieval import DEFAULT_RETRIEVER, Retriever
from shelfmark.schemas import QUALITY_GATE, STAGES
from shelfmark.scratch import output_folder
from shelfmark.sources.inputs import read_input, read_submitted_records
from shelfmark.sources.topics import Topic


def staged_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    topic: Topic | None = None,
    contract: Contract = BOOK_CONTRACT,
    rules: Sequence[Rule] = GATE_RULES,
    retriever: Retriever = DEFAULT_RETRIEVER,
) -> DataFrame:
    """Run the ingestion, lakehouse, quality gate and retrieval stages, skipping downstream stages on failure."""
    lakehouse = Lakehouse(output_folder(spark, output_dir), topic)
    pipeline = StagedPipeline(
        lakehouse,
        *_read_submissions_and_questions(spark, data_dir),
        contract,
        rules,
        retriever
    )
    stage_results = pipeline.report(pipeline.start().flow_id)
    stages = spark.tvf.posexplode(lit(list(STAGES))).selectExpr(
        "pos + 1 AS stage_no", "col AS stage"
    )
    return stages.join(stage_results, "stage", "left").selectExpr(
        "stage_no", "stage", "coalesce(status, 'SKIPPED') AS status", "amount", "run_id"
    )


def staged_run_resume(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    topic: Topic | None = None,
    contract: Contract = BOOK_CONTRACT,
    rules: Sequence[Rule] = GATE_RULES,
    retriever: Retriever = DEFAULT_RETRIEVER,
) -> DataFrame:
    """Run the pipeline; if the quality gate fails, quarantine the failing rows and resume from the gate."""
    lakehouse = Lakehouse(output_folder(spark, output_dir), topic)
    pipeline = StagedPipeline(
        lakehouse,
        *_read_submissions_and_questions(spark, data_dir),
        contract,
        rules,
        retriever
    )
    result = pipeline.start()
    if result.failed_stage == QUALITY_GATE:
        pipeline.resume()
    return pipeline.report(result.flow_id).drop("run_id")


def full_refresh_with_updates(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    topic: Topic | None = None,
    contract: Contract = BOOK_CONTRACT,
    rules: Sequence[Rule] = GATE_RULES,
) -> DataFrame:
    """Validate, publish, build the layers and merge the updates; return Gold with the number of passed checks."""
    lakehouse = Lakehouse(output_folder(spark, output_dir), topic)
    submissions = read_submitted_records(spark, data_dir)
    updates = read_input(spark, data_dir, "book_updates")
    checks_passed = refresh_with_updates(
        lakehouse, submissions, updates, contract, rules
    )
    return lakehouse.gold.read().withColumn("checks_passed", lit(checks_passed))


def _read_submissions_and_questions(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_submitted_records(spark, data_dir), read_input(
        spark, data_dir, "reader_questions"
    )
