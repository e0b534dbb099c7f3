"""Pack documents into training sequences with shortest-pack-first histogram packing (Krell et al., 2021).

The packing plan depends only on the histogram of piece lengths, so its cost is independent of corpus
size. For each length, the plan maps rank ranges to sequences. It is then joined to the pieces.
"""

from __future__ import annotations

import heapq
from collections import Counter
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr, lit, posexplode, rpad, struct

from shelfmark.llm.arrays import lengths_to_offsets, concat_ranges
from shelfmark.llm.batches import (
    binary_array,
    list_array,
    text_bytes,
    with_computed_columns,
)
from shelfmark.llm.token_ids import ID_TYPE, broadcast_encoder
from shelfmark.operators.ordering import scan_in_order
from shelfmark.operators.skew import ROWS_PER_TASK
from shelfmark.scratch import materialize

_SLOT_COLUMNS = (
    "length",
    "first_rank",
    "end_rank",
    "first_sequence",
    "per_sequence",
    "first_offset",
)


class PackingPattern(NamedTuple):
    """A layout shared by ``count`` sequences of ``tokens`` tokens each, stored as (length, piece count) runs."""

    tokens: int
    runs: tuple[tuple[int, int], ...]
    count: int

    def extended(self, length: int, count: int) -> PackingPattern:
        runs = dict(self.runs)
        runs[length] = runs.get(length, 0) + 1
        return PackingPattern(self.tokens + length, tuple(runs.items()), count)


def cut_into_pieces(
    docs: DataFrame, tokenizer_path: str, sequence_length: int, end_id: int
) -> DataFrame:
    """Tokenize each full text, append ``end_id``, and split the ids into pieces every ``sequence_length`` tokens.

    Returns one row per piece with ``doc_id``, ``start``, ``length``, ``doc_tokens`` and binary ``ids``.
    A null or empty text yields one piece containing only the end id. Every input row is treated as a
    document, including duplicates and rows with a null id. Other columns are ignored.
    """
    if sequence_length < 1:
        raise ValueError(f"A sequence holds at least one token, not {sequence_length}.")
    get_encoder = broadcast_encoder(docs.sparkSession, tokenizer_path, end_id)

    def tokenize_and_split(texts: list[bytes]) -> tuple:
        ids, doc_offsets = get_encoder().encode(texts)
        piece_counts = -(-np.diff(doc_offsets) // sequence_length)
        piece_offsets = np.append(
            np.repeat(doc_offsets[:-1], piece_counts)
            + concat_ranges(0, piece_counts) * sequence_length,
            len(ids),
        )
        return np.diff(doc_offsets), list_array(
            binary_array(ids, piece_offsets), lengths_to_offsets(piece_counts)
        )

    schema = "doc_tokens bigint, cut array<binary>"
    tokenized = with_computed_columns(
        docs.select("doc_id", "text"),
        [text_bytes()],
        schema,
        lambda: tokenize_and_split,
    )
    return tokenized.select(
        "doc_id", "doc_tokens", posexplode("cut").alias("number", "ids")
    ).selectExpr(
        "doc_id",
        f"number * {sequence_length}L AS start",
        f"octet_length(ids) DIV {ID_TYPE.itemsize} AS length",
        "doc_tokens",
        "ids",
    )


def place_pieces(pieces: DataFrame, sequence_length: int) -> DataFrame:
    """Assign each piece (``doc_id``, ``start``, ``length``) a ``sequence_id`` and an ``offset`` in that sequence.

    Sequences are numbered from 0 and filled contiguously from offset 0. Pieces of equal length are
    assigned in order of ``doc_id`` (nulls first) and ``start``, and each duplicate gets its own position.
    Empty input yields no sequences. Raises ``ValueError`` for a length outside 1 to ``sequence_length``.
    """
    spark = pieces.sparkSession
    pieces = pieces.drop("sequence_id", "offset")
    materialized = materialize(
        pieces.select("length", "doc_id", "start", struct("*").alias("piece"))
    )
    histogram = dict(materialized.groupBy("length").count().collect())
    slots = np.array(
        list(_iter_slots(plan_patterns(histogram, sequence_length))), np.int64
    ).reshape(-1, len(_SLOT_COLUMNS))

    # Skewed lengths that exceed one task's share of rows, such as the full sequence length, are ranked in ranges.
    avg_task_rows = (
        sum(histogram.values()) // int(spark.conf.get("spark.sql.shuffle.partitions"))
        + 1
    )
    ranked = scan_in_order(
        materialized,
        ["length"],
        ["doc_id", "start"],
        rows_per_task=min(avg_task_rows, ROWS_PER_TASK),
    )
    # Safe to broadcast: each length adds at most three patterns, so `sequence_length` alone bounds the slot count.
    joined = ranked.join(
        broadcast(spark.createDataFrame(pa.table(list(slots.T), _SLOT_COLUMNS))),
        "length",
    )
    return joined.filter("position >= first_rank AND position < end_rank").selectExpr(
        "piece.*",
        "first_sequence + (position - first_rank) DIV per_sequence AS sequence_id",
        "first_offset + (position - first_rank) % per_sequence * length AS offset",
    )


def assemble_sequences(
    placed_pieces: DataFrame, sequence_length: int, pad_id: int
) -> DataFrame:
    """Concatenate placed pieces into one row per ``sequence_id``, with padded ``ids`` and the piece ``lengths``."""
    grouped = placed_pieces.groupBy("sequence_id").agg(
        expr("sort_array(collect_list(struct(offset, length, ids))) AS run")
    )
    concatenated_ids = expr(
        "aggregate(run.ids, binary(''), (whole, ids) -> concat(whole, ids))"
    )
    padded_ids = rpad(
        concatenated_ids,
        sequence_length * ID_TYPE.itemsize,
        lit(np.array(pad_id, ID_TYPE).tobytes()),
    )
    return grouped.select(
        "sequence_id", padded_ids.alias("ids"), col("run.length").alias("lengths")
    )


def plan_patterns(
    histogram: Mapping[int, int], sequence_length: int
) -> list[PackingPattern]:
    """Build packing patterns by assigning pieces in bulk, longest first, to the shortest sequences they fit in."""
    if not all(length and 1 <= length <= sequence_length for length in histogram):
        raise ValueError(f"Pieces must have 1 to {sequence_length} tokens.")
    patterns: list[PackingPattern] = []
    for length, remaining in sorted(histogram.items(), reverse=True):
        while remaining and patterns and patterns[0].tokens + length <= sequence_length:
            shortest = heapq.heappop(patterns)
            num_assigned = min(remaining, shortest.count)
            heapq.heappush(patterns, shortest.extended(length, num_assigned))
            if num_assigned < shortest.count:
                heapq.heappush(
                    patterns, shortest._replace(count=shortest.count - num_assigned)
                )
            remaining -= num_assigned
        pieces_per_sequence = sequence_length // length
        num_full_sequences, remainder = divmod(remaining, pieces_per_sequence)
        for num_pieces, num_sequences in (
            (pieces_per_sequence, num_full_sequences),
            (remainder, 1),
        ):
            if num_pieces and num_sequences:
                heapq.heappush(
                    patterns,
                    PackingPattern(
                        length * num_pieces, ((length, num_pieces),), num_sequences
                    ),
                )
    return sorted(patterns, reverse=True)


def _iter_slots(patterns: list[PackingPattern]) -> Iterator[tuple[int, ...]]:
    """Yield one slot row per pattern run, assigning it a contiguous rank range of the pieces of that length."""
    next_rank: Counter[int] = Counter()
    first_sequence = 0
    for pattern in patterns:
        offset = 0
        for length, num_pieces in pattern.runs:
            first_rank = next_rank[length]
            next_rank[length] += num_pieces * pattern.count
            yield length, first_rank, next_rank[
                length
            ], first_sequence, num_pieces, offset
            offset += length * num_pieces
        first_sequence += pattern.count
