"""End-to-end pipeline tests on synthetic documents designed to exercise each stage."""

from pathlib import Path
from random import Random

import numpy as np
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from shelfmark.scratch import materialize
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    assert_conflicting_columns_preserved,
    make_documents_df,
    encode_token_ids,
    generate_text,
    with_conflicting_columns,
)
from tests.support import make_arrow_table, collect_sorted_rows

BENCHMARK_TEXT = "which of the seven made up rivers runs past the old mill today"
CONFLICTING_COLUMNS = (
    "selected",
    "log_weight",
    "n_dropped",
    "component_id",
    "spans",
    "clean_text",
    "length",
    "offset",
)


@pytest.fixture
def data_dir(tmp_path) -> str:
    labels = [
        {"doc_id": doc_id, "quality": int(doc_id < 500)}
        for doc_id in [*range(100), *range(500, 530)]
    ]
    pq.write_table(
        make_arrow_table(labels, "doc_id bigint, quality int"),
        tmp_path / "labels.parquet",
    )
    benchmark = make_arrow_table(
        [{"item_id": 1, "text": BENCHMARK_TEXT}], "item_id bigint, text string"
    )
    pq.write_table(benchmark, tmp_path / "benchmark.parquet")
    pq.write_table(
        make_arrow_table([], DOCUMENT_SCHEMA), tmp_path / "documents.parquet"
    )
    return str(tmp_path)


def test_each_stage_processes_previous_stage_output(spark, data_dir):
    rng = Random(14)
    clean = {doc_id: generate_text(rng, 150) for doc_id in range(100)} | {
        100: None,
        101: "",
        102: generate_text(rng, 20_000),
    }
    to_remove = {
        200: clean[1],
        201: f"{clean[2]} more",
        300: f"{generate_text(rng, 300)} {BENCHMARK_TEXT.upper()}!",
    }
    low_quality = {
        doc_id: generate_text(rng, 100).replace(" ", " $$$ ")
        for doc_id in range(500, 530)
    }
    with_footer = {doc_id: f"{clean[doc_id]}\nFollow us" for doc_id in range(10)}
    rows = [
        (doc_id, text, None, "site")
        for doc_id, text in (clean | with_footer | to_remove | low_quality).items()
    ]
    docs = with_conflicting_columns(
        make_documents_df(spark, [*rows, rows[20], (None, "no id", "en", None)]),
        *CONFLICTING_COLUMNS,
    )
    schema, stage_outputs = docs.dtypes, []

    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, data_dir))
        assert (
            docs.dtypes == schema and docs.filter("n_chars != length(text)").isEmpty()
        )
        assert_conflicting_columns_preserved(docs, *CONFLICTING_COLUMNS)
        stage_outputs.append(dict(collect_sorted_rows(docs, "doc_id", "text")))
    selected, stripped, deduplicated, decontaminated = stage_outputs

    assert (
        selected.keys() >= clean.keys() | to_remove.keys()
        and len(selected.keys() & low_quality.keys()) < len(low_quality) / 2
    )
    assert stripped == selected | clean
    assert stripped.keys() - deduplicated.keys() == {
        200,
        201,
    } and deduplicated.keys() - decontaminated.keys() == {300}
    token_counts_df = (
        corpus_pipeline.pack_sequences(spark, docs, data_dir)
        .groupBy("doc_id")
        .sum("length")
    )
    assert dict(collect_sorted_rows(token_counts_df)) == {
        doc_id: len(encode_token_ids(text)) for doc_id, text in decontaminated.items()
    }


def test_prepare_corpus_resumes_after_failure_and_stores_retained_token_ids(
    spark, data_dir, folder, monkeypatch
):
    def raise_connection_error(*_):
        raise ConnectionError("The cluster is gone.")

    text = generate_text(Random(15), 50)
    stages = corpus_pipeline.STAGES
    rows = [
        {"doc_id": doc_id, "text": doc_text}
        for doc_id, doc_text in enumerate([text, text, BENCHMARK_TEXT])
    ]
    pq.write_table(
        make_arrow_table(rows, DOCUMENT_SCHEMA), Path(data_dir) / "documents.parquet"
    )
    failing_stages = [(name, raise_connection_error) for name, _ in stages]

    monkeypatch.setattr(corpus_pipeline, "STAGES", stages[:2] + failing_stages[2:])
    with pytest.raises(ConnectionError):
        corpus_pipeline.prepare_corpus(spark, data_dir, folder.uri)
    monkeypatch.setattr(corpus_pipeline, "STAGES", failing_stages[:2] + stages[2:])
    (sequence,) = corpus_pipeline.prepare_corpus(spark, data_dir, folder.uri).collect()

    ids = encode_token_ids(text)
    assert sequence.lengths == [len(ids)]
    assert np.frombuffer(sequence.ids, "<u4").tolist() == ids + [0] * (1_024 - len(ids))


def test_empty_input_returns_no_sequences(spark, data_dir):
    assert corpus_pipeline.run(spark, data_dir).isEmpty()
