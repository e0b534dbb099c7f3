"""The command line: ``python -m shelfmark``. A job that refuses to go on exits with status 1."""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from shelfmark.catalog import discover_jobs
from shelfmark.errors import ShelfmarkError
from shelfmark.locations import Location
from shelfmark.operators.contract import build_book_contract
from shelfmark.operators.encoders import hashing_encoder
from shelfmark.operators.lineage import summarize_runs
from shelfmark.operators.pretrained import cross_encoder_scorer, sentence_encoder
from shelfmark.operators.quality import gate_rules
from shelfmark.plans import upkeep
from shelfmark.plans.answering import answer_from_gold
from shelfmark.plans.flows import StagedPipeline
from shelfmark.plans.gate import enforce_decision, read_validated_gold
from shelfmark.plans.ingestion import publish_validated
from shelfmark.plans.lakehouse import Lakehouse
from shelfmark.plans.retrieval import Retriever
from shelfmark.schemas import INGESTION, REGISTRY_YEAR, STAGES
from shelfmark.scratch import scratch_folder
from shelfmark.session import build_session
from shelfmark.sources.inputs import (
    read_csv,
    read_csv_inferred,
    read_input,
    read_submitted_records,
)
from shelfmark.sources.tables import SnapshotTable
from shelfmark.sources.topics import FolderTopic, KafkaTopic, Topic

_KAFKA_PREFIX = "kafka://"


def main(
    arguments: Sequence[str] | None = None, spark: SparkSession | None = None
) -> int:
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("shelfmark").setLevel(logging.INFO)
    try:
        options.action(spark or build_session(options.master), options)
    except ShelfmarkError as failure:
        print(failure, file=sys.stderr)
        return 1
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="shelfmark", description="Jobs of the book registry."
    )
    parser.add_argument(
        "--master", help="Spark master; by default that of spark-submit"
    )
    parser.add_argument(
        "--current-year",
        type=int,
        default=REGISTRY_YEAR,
        help="last year of publication to accept",
    )
    parser.add_argument("--topic", help=f"a folder, or {_KAFKA_PREFIX}SERVERS/NAME")
    parser.add_argument("--encoder", help="folder of a pretrained sentence encoder")
    parser.add_argument("--reranker", help="folder of a pretrained cross-encoder")
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(
        name: str, action, summary: str | None = None
    ) -> argparse.ArgumentParser:
        summary = summary or action.__doc__
        added = commands.add_parser(name, help=summary, description=summary)
        added.set_defaults(action=action)
        return added

    flow = command("flow", _flow)
    flow.add_argument("lakehouse")
    source = flow.add_mutually_exclusive_group(required=True)
    source.add_argument(
        "--data-dir", help="folder with the submissions and reader_questions tables"
    )
    source.add_argument("--csv", help="raw submissions as CSV with header")
    flow.add_argument(
        "--question",
        action="append",
        default=[],
        help="answer this instead of the readers' questions",
    )
    part = flow.add_mutually_exclusive_group()
    part.add_argument(
        "--resume",
        action="store_true",
        help="go on with the latest flow, quarantining what fails",
    )
    part.add_argument(
        "--stage",
        choices=STAGES,
        help="run only this stage, as one task of a scheduler",
    )

    command("inspect", _inspect).add_argument("csv")
    for action in (_history, _recount, _gate, _repair, _audit, _tidy):
        command(action.__name__.lstrip("_"), action).add_argument("lakehouse")

    merge = command("merge", _merge)
    merge.add_argument("lakehouse")
    merge.add_argument("data_dir", help="folder with the book_updates table")

    lookup = command("lookup", _lookup)
    lookup.add_argument("lakehouse")
    lookup.add_argument("book_id", type=int)

    publish = command("publish", _publish)
    publish.add_argument("lakehouse")
    publish.add_argument("csv")
    publish.add_argument(
        "--batch",
        type=int,
        help="a number for these records, so that a retry sends none twice",
    )

    ask = command("ask", _ask)
    ask.add_argument("lakehouse")
    ask.add_argument("question", nargs="+")
    ask.add_argument("--top-k", type=int, default=Retriever.top_k)

    for name, job in discover_jobs().items():
        _add_job_options(
            command(name, _run_job, inspect.getdoc(job).splitlines()[0]), job
        )
    return parser


def _add_job_options(
    parser: argparse.ArgumentParser, job: Callable[..., DataFrame]
) -> None:
    """Offer a job's folders, numbers and switches as options. Its other parameters follow from the global ones."""
    parser.set_defaults(job=job)
    parser.add_argument("data_dir", help="folder with the input tables")
    parser.add_argument(
        "--result",
        help="write the result here as Parquet instead of showing its first rows",
    )
    for parameter in inspect.signature(job).parameters.values():
        flag = f"--{parameter.name.replace('_', '-')}"
        if parameter.name == "output_dir":
            parser.add_argument(flag, help="where the job keeps its tables")
        elif parameter.name == "model_dir":
            parser.add_argument(
                flag, required=True, help="folder with model.onnx and tokenizer.json"
            )
        elif parameter.annotation is int:
            parser.add_argument(
                flag, type=int, default=parameter.default, help="default: %(default)s"
            )
        elif parameter.annotation is bool:
            parser.add_argument(flag, action="store_true")


def _flow(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run ingestion, lakehouse, quality gate and retrieval, and fail if a stage does."""
    if options.csv:
        submissions = read_csv(Location(spark, options.csv))
    else:
        submissions = read_submitted_records(spark, options.data_dir)
    if options.csv or options.question:
        asks = _create_questions_df(spark, options.question)
    else:
        asks = read_input(spark, options.data_dir, "reader_questions")
    contract = build_book_contract(options.current_year)
    rules = gate_rules(options.current_year)
    run = StagedPipeline(
        _open_lakehouse(spark, options),
        submissions,
        asks,
        contract,
        rules,
        _build_retriever(options),
    )
    if options.stage:
        outcome = run.advance(options.stage)
    else:
        outcome = run.resume() if options.resume else run.start()
    outcome.raise_if_failed()


def _inspect(spark: SparkSession, options: argparse.Namespace) -> None:
    """Show the inferred column types and the first records of a CSV."""
    records = read_csv_inferred(Location(spark, options.csv))
    records.printSchema()
    records.show(5, truncate=60)


def _history(spark: SparkSession, options: argparse.Namespace) -> None:
    """Show the latest runs in a lakehouse's lineage, with their outcomes and durations."""
    runs = summarize_runs(_open_lakehouse(spark, options).run_log.events())
    runs.orderBy("started_at", ascending=False).show(truncate=False)


def _publish(spark: SparkSession, options: argparse.Namespace) -> None:
    """Publish a validated CSV to the topic."""
    house = _open_lakehouse(spark, options)
    with house.run_log.stage(INGESTION) as run:
        run.facets["recordCount"] = publish_validated(
            Location(spark, options.csv), house.topic, options.batch
        )


def _merge(spark: SparkSession, options: argparse.Namespace) -> None:
    """Merge new batches of updates into a lakehouse's Silver."""
    upkeep.merge(
        _open_lakehouse(spark, options),
        read_input(spark, options.data_dir, "book_updates"),
    )


def _lookup(spark: SparkSession, options: argparse.Namespace) -> None:
    """Show a book as a lakehouse's Silver holds it."""
    _open_lakehouse(spark, options).look_up(options.book_id).show(truncate=60)


def _recount(spark: SparkSession, options: argparse.Namespace) -> None:
    """Bring a lakehouse's Gold up to its Silver."""
    upkeep.refresh_gold(_open_lakehouse(spark, options))


def _gate(spark: SparkSession, options: argparse.Namespace) -> None:
    """Check a lakehouse's layers as they are, store the decision, and fail unless all checks pass."""
    house = _open_lakehouse(spark, options)
    upkeep.run_quality_gate(house, gate_rules(options.current_year)).show(
        truncate=False
    )
    enforce_decision(house.gate_decision)


def _repair(spark: SparkSession, options: argparse.Namespace) -> None:
    """Quarantine the Silver rows that break a check, and recount Gold."""
    upkeep.repair_silver(
        _open_lakehouse(spark, options), gate_rules(options.current_year)
    )


def _audit(spark: SparkSession, options: argparse.Namespace) -> None:
    """Show the gate's checks on a lakehouse, and whether its Gold matches its Silver."""
    upkeep.audit_layers(
        _open_lakehouse(spark, options), gate_rules(options.current_year)
    ).show(truncate=False)


def _tidy(spark: SparkSession, options: argparse.Namespace) -> None:
    """Combine a lakehouse's small files, and list the superseded folders that may now be deleted."""
    for folder in _open_lakehouse(spark, options).tidy():
        print(folder)


def _ask(spark: SparkSession, options: argparse.Namespace) -> None:
    """Answer questions about the holdings from a lakehouse's Gold, which must have passed the gate."""
    gold = read_validated_gold(_open_lakehouse(spark, options))
    asks = _create_questions_df(spark, options.question)
    answers = answer_from_gold(
        gold,
        asks,
        SnapshotTable(scratch_folder(spark)),
        _build_retriever(options, options.top_k),
    )
    for row in answers.orderBy("ask_id").collect():
        print(
            row.question,
            row.answer,
            row.citation,
            f"Passage: {row.retrieved_passage}\n",
            sep="\n",
        )


def _run_job(spark: SparkSession, options: argparse.Namespace) -> None:
    retriever = _build_retriever(options)
    available = vars(options) | {
        "spark": spark,
        "contract": build_book_contract(options.current_year),
        "rules": gate_rules(options.current_year),
        "topic": _resolve_topic(spark, options.topic),
        "retriever": retriever,
        "encoder": retriever.encoder,
        "scorer": retriever.scorer,
    }
    result = options.job(
        **{name: available[name] for name in inspect.signature(options.job).parameters}
    )
    if options.result:
        result.write.parquet(options.result)
    else:
        result.show(truncate=60)


def _open_lakehouse(spark: SparkSession, options: argparse.Namespace) -> Lakehouse:
    return Lakehouse(
        Location(spark, options.lakehouse), _resolve_topic(spark, options.topic)
    )


def _resolve_topic(spark: SparkSession, address: str | None) -> Topic | None:
    if address is None:
        return None
    if address.startswith(_KAFKA_PREFIX):
        servers, _, name = address.removeprefix(_KAFKA_PREFIX).partition("/")
        return KafkaTopic(spark, servers, name)
    return FolderTopic(Location(spark, address))


def _build_retriever(
    options: argparse.Namespace, top_k: int = Retriever.top_k
) -> Retriever:
    encoder = sentence_encoder(options.encoder) if options.encoder else hashing_encoder
    return Retriever(
        encoder,
        cross_encoder_scorer(options.reranker) if options.reranker else None,
        top_k,
    )


def _create_questions_df(spark: SparkSession, questions: Sequence[str]) -> DataFrame:
    return spark.createDataFrame(
        list(enumerate(questions, 1)), "ask_id bigint, question string"
    )
