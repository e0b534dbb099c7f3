"""Tests for sequence packing: each token is packed once, and the histogram plan matches worst-fit decreasing."""

from collections import Counter, defaultdict
from itertools import accumulate
from random import Random
from zlib import crc32

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfmark.llm import queries
from shelfmark.llm.packing import (
    assemble_sequences,
    cut_into_pieces,
    place_pieces,
    plan_patterns,
)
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


def collect_validated_sequences(
    pieces: list[dict], sequence_length: int
) -> dict[int, list[dict]]:
    """Group pieces by sequence in offset order, asserting that they are contiguous and fit in ``sequence_length``."""
    sequences = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece["offset"]):
        sequences[piece["sequence_id"]].append(piece)
    assert sorted(sequences) == list(range(len(sequences)))
    for sequence_pieces in sequences.values():
        *offsets, total = accumulate(
            (piece["length"] for piece in sequence_pieces), initial=0
        )
        assert [
            piece["offset"] for piece in sequence_pieces
        ] == offsets and total <= sequence_length
    return sequences


@settings(max_examples=300, deadline=None, database=None)
@given(st.dictionaries(st.integers(1, 24), st.integers(1, 30)))
def test_patterns_match_worst_fit_decreasing(histogram):
    totals = []
    for length in sorted(Counter(histogram).elements(), reverse=True):
        if totals and min(totals) + length <= 24:
            totals[totals.index(min(totals))] += length
        else:
            totals.append(length)
    patterns = plan_patterns(histogram, 24)
    assert sorted(
        pattern.tokens for pattern in patterns for _ in range(pattern.count)
    ) == sorted(totals)
    placed_lengths = (
        length
        for pattern in patterns
        for length, n_pieces in pattern.runs
        for _ in range(n_pieces * pattern.count)
    )
    assert Counter(placed_lengths) == histogram and len(patterns) <= 3 * len(histogram)


def test_plan_stays_small_for_a_trillion_pieces():
    patterns = plan_patterns(
        {length: 10**9 + length for length in range(1, 1_025)}, 1_024
    )
    assert len(patterns) <= 3 * 1_024
    assert sum(p.tokens * p.count for p in patterns) > 0.999 * 1_024 * sum(
        p.count for p in patterns
    )


def test_rejects_piece_longer_than_sequence():
    with pytest.raises(ValueError):
        plan_patterns({9: 1}, 8)


def test_packing_round_trips_edge_cases_and_duplicates(spark):
    rng = Random(7)
    texts = [
        *EDGE_CASE_TEXTS,
        *["the same text"] * 200,
        *(generate_text(rng, rng.randrange(40)) for _ in range(100)),
    ]
    rows = [
        *enumerate([*texts, generate_text(rng, 20_000)]),
        (3, "one"),
        (None, "no id"),
    ]
    docs = with_conflicting_columns(
        make_documents_df(spark, rows), "start", "length", "ids"
    )
    placed_df = place_pieces(
        with_conflicting_columns(
            cut_into_pieces(docs, tokenizer_path(), 32, 0), "position"
        ),
        32,
    )
    assembled = {
        sequence_id: (ids, lengths)
        for sequence_id, ids, lengths in collect_sorted_rows(
            assemble_sequences(placed_df, 32, pad_id=99_999)
        )
    }

    actual = Counter()
    for sequence_id, pieces in collect_validated_sequences(
        placed_df.toArrow().to_pylist(), 32
    ).items():
        ids, lengths = (
            np.frombuffer(assembled[sequence_id][0], "<u4").tolist(),
            assembled[sequence_id][1],
        )
        assert lengths == [piece["length"] for piece in pieces] and ids[
            sum(lengths) :
        ] == [99_999] * (32 - sum(lengths))
        for piece in pieces:
            tokens = enumerate(
                ids[piece["offset"] :][: piece["length"]], piece["start"]
            )
            actual.update((piece["doc_id"], *token) for token in tokens)
    assert actual == Counter(
        (doc_id, *token)
        for doc_id, text in rows
        for token in enumerate(encode_token_ids(text))
    )


def test_empty_input_returns_no_sequences(spark):
    assert queries.packing_layout(make_documents_df(spark, [])).isEmpty()


def test_sample_corpus_is_fully_packed_with_under_one_percent_padding(
    spark, sample_dir
):
    tokens_by_doc = {
        row["doc_id"]: encode_token_ids(row["text"])
        for row in read_sample_table(sample_dir, "documents").to_pylist()
    }
    pieces = queries.packed_pieces(spark, sample_dir).toArrow().to_pylist()
    packed_counts = Counter()
    for piece in sorted(pieces, key=lambda piece: piece["start"]):
        tokens = tokens_by_doc[piece["doc_id"]]
        assert (piece["start"], piece["doc_tokens"]) == (
            packed_counts[piece["doc_id"]],
            len(tokens),
        )
        assert piece["ids_crc32"] == crc32(
            np.array(tokens[piece["start"] :][: piece["length"]], "<u4")
        )
        packed_counts[piece["doc_id"]] += piece["length"]
    assert packed_counts == {
        doc_id: len(tokens) for doc_id, tokens in tokens_by_doc.items()
    }
    assert packed_counts.total() > 0.99 * 1_024 * len(
        collect_validated_sequences(pieces, 1_024)
    )
