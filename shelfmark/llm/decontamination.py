"""Detect and remove benchmark contamination in training text.

Each task builds an FM-index over one shard of a few megabytes at a time and searches it for all
benchmark n-grams. The corpus is never shuffled.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    expr,
    octet_length,
    pmod,
    struct,
    xxhash64,
)

from shelfmark.llm.arrays import distinct, lengths_to_row_indices, concat_ranges
from shelfmark.llm.batches import Compute, list_array, text_bytes, with_computed_columns
from shelfmark.llm.fm_index import FMIndex
from shelfmark.llm.words import SPLIT_ON_PUNCTUATION, Words
from shelfmark.scratch import materialize

SHARD_BYTES = 2 << 20
BLOCK_BYTES = 4 << 20

_SPANS = "array<struct<first: bigint, end: bigint>>"


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    shard_bytes: int = SHARD_BYTES,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Find all matches of benchmark n-grams (n = ``window_words``) in each document's full ``text``.

    ``benchmark`` has columns ``item_id`` and ``text``. Items shorter than the window must match in
    full. Words are runs of ASCII letters, digits and characters of any other script; only A-Z is
    lowercased. Adds these columns:

    - ``n_words``, ``n_hit``: the total word count and the number of words covered by a match;
    - ``spans``: the matched word ranges ``[first, end)``, merged where overlapping or adjacent;
    - ``item_ids``: the distinct IDs of the matched items, as sorted strings;
    - ``clean_text``: the text with the spans removed.

    Null and empty texts have no words and are left unchanged. Items without words never match.
    Items with a null ID match but are omitted from ``item_ids``. Rows are processed independently,
    so duplicates and null IDs need no special handling. An empty benchmark produces no matches.

    The benchmark is broadcast in blocks of about ``block_bytes``, with one corpus scan per block.
    """
    if window_words < 1:
        raise ValueError(f"A window needs at least one word, not {window_words}.")
    items = benchmark.select(
        col("item_id").cast("string"), text_bytes().alias("text")
    ).distinct()
    total_bytes = items.agg(F.sum(octet_length("text") + 16)).first()[0] or 1
    num_blocks = math.ceil(total_bytes / block_bytes)

    annotated = docs.withColumns(
        {"spans": array().cast(_SPANS), "item_ids": array().cast("array<string>")}
    )
    for block_id in range(num_blocks):
        if block_id:
            # Materialize to force a stage boundary, so each task holds at most one broadcast block.
            annotated = materialize(annotated.drop("clean_text"))
        block = (
            items.filter(pmod(xxhash64("item_id", "text"), num_blocks) == block_id)
            .toArrow()
            .to_pydict()
        )
        annotated = _search_block(
            annotated,
            docs.sparkSession.sparkContext.broadcast(block),
            window_words,
            shard_bytes,
        )
    return annotated.withColumns(
        {
            "n_hit": expr(
                "aggregate(spans, 0L, (hit, span) -> hit + span['end'] - span['first'])"
            ),
            "clean_text": coalesce(col("clean_text").cast("string"), "text"),
        }
    )


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    max_hit_share: float = 0,
    window_words: int = 10,
) -> DataFrame:
    """Remove the contamination found by `find_contamination`, preserving the columns of ``docs``.

    Documents whose fraction of matched words exceeds ``max_hit_share`` are dropped; the rest have
    their matched spans removed. By default any match drops the document, since the text around a
    test item often contains its answer.
    """
    annotated = find_contamination(
        docs.select(struct("*").alias("row"), "text"), benchmark, window_words
    )
    filtered = annotated.filter(col("n_hit") <= max_hit_share * col("n_words"))
    return filtered.select(
        col("row").withField("text", col("clean_text")).alias("row")
    ).select("row.*")


def _search_block(
    docs: DataFrame, items: Broadcast, window_words: int, shard_bytes: int
) -> DataFrame:
    """Merge the matches for one benchmark block into the existing ``spans`` and ``item_ids``."""

    def make_compute() -> Compute:
        item_ids = items.value["item_id"]
        item_words = Words.split(items.value["text"], SPLIT_ON_PUNCTUATION)
        window_counts = np.maximum(
            item_words.counts - window_words + 1, item_words.counts > 0
        )
        item_idx = lengths_to_row_indices(window_counts)
        starts = concat_ranges(item_words.bounds[:-1], window_counts)
        lengths = np.minimum(item_words.counts, window_words)[item_idx]

        def compute(
            texts: list[bytes], prev_spans: pa.Array, prev_item_ids: pa.Array
        ) -> tuple:
            words = Words.split(texts, SPLIT_ON_PUNCTUATION)
            index = FMIndex(words)
            rows, counts = index.search(item_words.hashes, starts, lengths)
            # Deduplicate windows by index row and length, so each distinct n-gram is located only once.
            hits = np.flatnonzero(counts)
            _, first_idx, inverse = np.unique(
                rows[hits] << 32 | lengths[hits], return_index=True, return_inverse=True
            )
            unique_hits = hits[first_idx]
            ngram_idx = lengths_to_row_indices(counts[unique_hits])
            text_idx, offsets = index.locate(
                concat_ranges(rows[unique_hits], counts[unique_hits])
            )

            ids_by_ngram: list[set] = [set() for _ in unique_hits]
            for ngram, item in zip(
                inverse.tolist(), item_idx[hits].tolist(), strict=True
            ):
                ids_by_ngram[ngram].add(item_ids[item])
            ids_by_text = [set(ids) for ids in prev_item_ids.to_pylist()]
            for pair in distinct(text_idx << 32 | ngram_idx).tolist():
                ids_by_text[pair >> 32] |= ids_by_ngram[pair & 0xFFFFFFFF]
            spans = _merge_spans(
                words,
                text_idx,
                offsets,
                offsets + lengths[unique_hits][ngram_idx],
                prev_spans,
            )
            return (
                words.counts,
                spans,
                [sorted(ids - {None}) for ids in ids_by_text],
                _remove_spans(texts, words, spans),
            )

        return compute

    schema = (
        f"n_words bigint, spans {_SPANS}, item_ids array<string>, clean_text binary"
    )
    return with_computed_columns(
        docs,
        [text_bytes(), col("spans"), col("item_ids")],
        schema,
        make_compute,
        shard_bytes,
    )


def _merge_spans(
    words: Words,
    text_idx: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    prev_spans: pa.Array,
) -> pa.Array:
    """Combine new matches with each text's previous spans, merging overlapping and adjacent ranges."""
    prev_starts, prev_ends = (
        column.to_numpy() for column in prev_spans.flatten().flatten()
    )
    text_idx = np.append(
        text_idx, lengths_to_row_indices(prev_spans.value_lengths().to_numpy())
    )
    # Pack the text index into the high bits so spans from different texts never merge.
    starts = text_idx << 32 | np.append(starts, prev_starts)
    ends = text_idx << 32 | np.append(ends, prev_ends)
    order = np.argsort(starts)
    starts = starts[order]
    max_ends = np.maximum.accumulate(ends[order])
    is_span_start = starts > np.append(-1, max_ends)[:-1]
    starts = starts[is_span_start]
    ends = max_ends[np.roll(is_span_start, -1)]
    spans = pa.StructArray.from_arrays(
        [starts & 0xFFFFFFFF, ends & 0xFFFFFFFF], ["first", "end"]
    )
    return list_array(
        spans, np.searchsorted(starts >> 32, np.arange(len(words.bounds)))
    )


def _remove_spans(
    texts: list[bytes], words: Words, spans: pa.Array
) -> list[bytes | None]:
    """Return each text with its spans removed, or None for texts that have no spans."""
    cleaned: list[bytes | None] = [None] * len(texts)
    for text_idx in np.flatnonzero(spans.value_lengths().to_numpy()).tolist():
        word_slice = slice(*words.bounds[text_idx : text_idx + 2])
        byte_starts = words.starts[word_slice] - words.text_starts[text_idx]
        byte_ends = byte_starts + words.lengths[word_slice]
        span_starts, span_ends = (
            column.to_numpy() for column in spans[text_idx].values.flatten()
        )
        clean_ranges = zip(
            [0, *byte_ends[span_ends - 1]],
            [*byte_starts[span_starts], None],
            strict=True,
        )
        cleaned[text_idx] = b"".join(
            texts[text_idx][start:end] for start, end in clean_ranges
        )
    return cleaned
