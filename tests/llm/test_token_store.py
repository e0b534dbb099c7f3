"""Tests for exact token store round trips via raw shard files, point lookups and batch fetches."""

from itertools import accumulate
from pathlib import Path
from random import Random
from zlib import crc32

import numpy as np
import pytest
from pyspark import TaskContext

from shelfmark.errors import MissingInputError
from shelfmark.llm import queries, token_ids
from shelfmark.llm.perfect_hash import PerfectHash
from shelfmark.llm.token_ids import Encoder
from shelfmark.llm.token_store import TokenStore, write_token_store
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    encode_token_ids,
    generate_text,
    read_sample_table,
    tokenizer_path,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows


@pytest.mark.parametrize("count", [0, 1, 2, 63, 64, 50_000])
def test_perfect_hash_is_minimal_and_compact(count):
    keys = np.random.default_rng(count).permutation(count) * 977 - 1_000
    perfect_hash, n_bytes = PerfectHash.from_bytes(
        PerfectHash.build(keys).to_bytes() + b"what follows"
    )
    assert sorted(perfect_hash.slots(keys)) == list(range(count))
    assert (
        perfect_hash.slots(np.arange(10**9, 10**9 + 99)).max() < max(count, 0)
        and n_bytes <= 400 + count / 2
    )


def test_edge_cases_round_trip_via_shards_get_and_fetch(spark, folder):
    rng = Random(11)
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(rng, 200_000),
        *(generate_text(rng, 20) for _ in range(200)),
    ]
    texts_by_id = dict(
        zip([-(2**63), 2**63 - 1, *rng.sample(range(-999, 999, 2), len(texts))], texts)
    ) | {2: "a"}
    docs = with_conflicting_columns(
        make_documents_df(
            spark, [*texts_by_id.items(), (2, "b"), (2, "a"), (None, "lost")]
        ),
        "index",
    )
    folder = folder / "a 100% odd name"
    write_token_store(
        docs, folder, tokenizer_path(), end_id=0, shards=3, keys_per_index=20
    )
    store = TokenStore.open(folder.uri)
    expected = {
        doc_id: encode_token_ids(texts_by_id[doc_id]) for doc_id in sorted(texts_by_id)
    }

    payload = b"".join(
        path.read_bytes() for path in sorted(Path(folder.uri).glob("shard-*.bin"))
    )
    assert np.frombuffer(payload, "<u2").tolist() == [
        token for ids in expected.values() for token in ids
    ]
    assert {doc_id: store.get(doc_id).tolist() for doc_id in texts_by_id} == expected
    assert all(store.get(doc_id) is None for doc_id in range(4, 400, 2))

    offsets = dict(zip(expected, accumulate(map(len, expected.values()), initial=0)))
    requested_ids = sorted([*list(texts_by_id)[::2], 2, 2])
    fetched = collect_sorted_rows(
        store.fetch(
            make_documents_df(
                spark, [(doc_id, None) for doc_id in [*requested_ids, 4, None]]
            )
        )
    )
    expected_bytes = {
        doc_id: np.array(ids, "<u4").tobytes() for doc_id, ids in expected.items()
    }
    assert fetched == [
        (doc_id, offsets[doc_id], len(expected[doc_id]), expected_bytes[doc_id])
        for doc_id in requested_ids
    ]


def test_failed_write_task_succeeds_on_retry(spark, folder, monkeypatch):
    class FailOnceEncoder(Encoder):
        def encode(self, texts):
            if TaskContext.get().attemptNumber() == 0:
                raise ConnectionError("The executor was lost.")
            return super().encode(texts)

    monkeypatch.setattr(token_ids, "Encoder", FailOnceEncoder)
    store = write_token_store(
        make_documents_df(spark, [(1, "a b"), (2, "c")]),
        folder,
        tokenizer_path(),
        end_id=70_000,
    )
    assert store.id_type == "<u4" and sum(store.shard_lengths) == 5
    assert store.get(1).tolist() == [*encode_token_ids("a b")[:-1], 70_000]


def test_empty_store_returns_no_matches_and_cannot_be_overwritten(spark, folder):
    with pytest.raises(MissingInputError):
        TokenStore.open(folder.uri)
    store = write_token_store(
        make_documents_df(spark, []), folder, tokenizer_path(), end_id=0
    )
    assert (
        store.get(1) is None
        and store.fetch(make_documents_df(spark, [(1, None)])).isEmpty()
    )
    with pytest.raises(FileExistsError):
        write_token_store(
            make_documents_df(spark, []), folder, tokenizer_path(), end_id=0
        )


def test_stored_sample_corpus_matches_tokenizer_output(spark, sample_dir):
    docs = read_sample_table(sample_dir, "documents").sort_by("doc_id").to_pydict()
    ids = [np.array(encode_token_ids(text), "<u4") for text in docs["text"]]
    expected = zip(
        docs["doc_id"],
        accumulate(map(len, ids), initial=0),
        map(len, ids),
        map(crc32, ids),
    )
    assert collect_sorted_rows(queries.stored_token_ids(spark, sample_dir)) == list(
        expected
    )
