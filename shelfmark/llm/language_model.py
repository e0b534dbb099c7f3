"""Train a maximum-entropy language model on a corpus and score texts with it.

Texts are tokenized on whitespace, with A-Z lowercased and an end token appended. A token's
probability is ``P(class | history) * P(slot | class, history) * P(token | slot, history)``, computed by the
hierarchical softmax in `shelfmark.llm.maxent`. The most frequent tokens get dedicated slots. The others
are hashed to shared slots by spelling, and further softmaxes split those until each token has its own leaf.

Vocabulary size is unbounded: the head is broadcast and the tail remains a DataFrame. During the text scan,
a token outside the head is resolved only as far as its slot's residual leaf. The rest of its path is
resolved after a join with the tail.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import asdict, dataclass, replace
from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    floor,
    inline,
    isnull,
    lit,
    log10,
    log2,
    monotonically_increasing_id,
    pmod,
    xxhash64,
)

from shelfmark.llm.arrays import mix, row_sums
from shelfmark.llm.batches import (
    Compute,
    binary_array,
    list_array,
    summarize_texts,
    text_bytes,
    with_computed_columns,
)
from shelfmark.llm.maxent import FEATURES, Events, MaxEnt, build_histories
from shelfmark.llm.model_files import read_model, write_model
from shelfmark.llm.word_trees import RangeTree, SlotTree, divide_slots
from shelfmark.llm.words import Words
from shelfmark.locations import Location
from shelfmark.operators.ordering import scan_in_order
from shelfmark.operators.skew import salted_join
from shelfmark.scratch import materialize

# Additive smoothing, applied to the count of every token including the out-of-vocabulary (OOV) token.
_SMOOTHING = 0.5
# A task merges and flushes its partial counts once it has buffered this many.
_PENDING_COUNTS = 1_000_000
_PARTITIONS_PER_TRAINER = 4
# Each block is averaged as a separate group, and the per-group overhead far exceeds the cost of the arithmetic.
_BLOCK_WEIGHTS = 1 << 15
_BLOCKS_PER_BATCH = 32
_MIN_ROW_BITS = 15

_HISTORY_COLUMNS = ("last", "second_last", "third_last", "last_slot")
_RARE_TOKEN_COLUMNS = ("token", "slot", *_HISTORY_COLUMNS)
_RARE_TOKEN_SCHEMA = ", ".join(f"{name} bigint" for name in _RARE_TOKEN_COLUMNS)
_WEIGHT_DELTA_SCHEMA = "block bigint, seen bigint, change binary"


@dataclass(frozen=True)
class ModelShape:
    """Size limits that bound per-task memory. They affect where a token is processed but never exclude one."""

    # Outputs per softmax: the number of classes, of slots per class, and of children of a subdivided slot.
    width: int = 32
    # Each feature type is hashed into about one weight per training token, capped at 2**row_bits rows.
    row_bits: int = 17
    # Maximum number of tokens to broadcast with their counts.
    head_tokens: int = 1 << 19

    @property
    def slots(self) -> int:
        return self.width**2

    @property
    def own_slots(self) -> int:
        return self.slots // 2

    def new_weights(self, tokens: int) -> np.ndarray:
        """Allocate weights for ``tokens`` training tokens. Storage and transfer use float16; computation uses float32."""
        target_bits = (
            max((tokens // self.width).bit_length(), _MIN_ROW_BITS) if tokens else 0
        )
        return np.zeros(
            (FEATURES, 1 << min(target_bits, self.row_bits), self.width), np.float16
        )


class HeadVocabulary(NamedTuple):
    """Frequent tokens and their counts in descending frequency order, plus the softmax trees for all tokens."""

    tokens: np.ndarray
    counts: np.ndarray
    # The leaf of each head token, followed by the residual leaf of each slot.
    leaves: np.ndarray
    slot_mass: np.ndarray
    divided: np.ndarray
    # Three rows: slot, count, and the number of tail tokens with that slot and count. Count 0 represents OOV.
    bands: np.ndarray

    def tree(self, shape: ModelShape) -> SlotTree:
        return SlotTree(shape.width, self.slot_mass, self.divided)

    def tail_tree(self, shape: ModelShape) -> RangeTree:
        slots, counts, sizes = self.bands
        return RangeTree(shape.width, slots, sizes, counts + _SMOOTHING)


@dataclass(frozen=True)
class LanguageModel:
    """A trained model, as returned by `train_language_model`.

    ``head`` is a broadcast `HeadVocabulary`; ``tail`` maps every other token to its position within its slot.
    """

    shape: ModelShape
    head: Broadcast
    tail: DataFrame
    weights: Broadcast
    tail_weights: Broadcast
    train_tokens: int
    distinct_tokens: int

    @classmethod
    def load(cls, model_dir: Location) -> LanguageModel:
        """Load a model written by `save`."""
        metadata, arrays = read_model(model_dir)
        if "tail_weights" not in arrays:
            raise ValueError(
                f"The model at {model_dir} has no weights for its rare tokens and must be trained again."
            )
        broadcast = model_dir.spark.sparkContext.broadcast
        head = broadcast(
            HeadVocabulary(*(arrays[name] for name in HeadVocabulary._fields))
        )
        tail = model_dir.spark.read.parquet((model_dir / "tail").uri)
        weights = broadcast(arrays["weights"]), broadcast(arrays["tail_weights"])
        return cls(
            ModelShape(**metadata.pop("shape")), head, tail, *weights, **metadata
        )

    def save(self, model_dir: Location) -> None:
        """Save the model to a new or empty directory so that other applications can load it for scoring."""
        totals = {
            "train_tokens": self.train_tokens,
            "distinct_tokens": self.distinct_tokens,
        }
        arrays = self.head.value._asdict() | {
            "weights": self.weights.value,
            "tail_weights": self.tail_weights.value,
        }
        write_model(
            model_dir, totals | {"shape": asdict(self.shape)}, arrays, tail=self.tail
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Score every row of ``docs``, including duplicates and rows with a null id.

        Returns ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``,
        ``score`` (the log10 probability of the whole text) and ``base_score`` (the same under a
        smoothed unigram model). A null or empty text has only the end token. Other columns are ignored.
        """
        shape = self.shape
        head = self.head
        weights = self.weights
        tail_weights = self.tail_weights

        def create_head_scorer() -> Compute:
            head_index = pd.Index(head.value.tokens)
            model = MaxEnt(weights.value, head.value.tree(shape))
            # Tokens outside the head have rank -1, which indexes the trailing zero.
            gains = np.append(np.log10(1 + head.value.counts / _SMOOTHING), 0)

            def score_batch(texts: list[bytes]) -> tuple:
                token_batch = _TokenBatch.read(texts, head_index, shape)
                log_probs = row_sums(
                    model.log_probabilities(token_batch.events(head.value)),
                    token_batch.bounds,
                )
                rare_offsets = np.searchsorted(
                    np.flatnonzero(token_batch.ranks < 0), token_batch.bounds
                )
                rare_tokens = list_array(
                    pa.StructArray.from_arrays(token_batch.rare(), _RARE_TOKEN_COLUMNS),
                    rare_offsets,
                )
                return (
                    np.diff(token_batch.bounds),
                    log_probs,
                    row_sums(gains[token_batch.ranks], token_batch.bounds),
                    rare_tokens,
                )

            return score_batch

        def score_rare_tokens(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            tree = head.value.tail_tree(shape)
            model = MaxEnt(tail_weights.value, tree)
            for batch in batches:
                log_probs = model.log_probabilities(_tail_events(batch, tree))
                yield pa.record_batch(
                    {
                        "row": batch["row"],
                        "count": batch["count"],
                        "log_chance": log_probs,
                    }
                )

        # A token's unigram score is the OOV log probability plus a gain that depends only on its count.
        schema = f"n_tokens bigint, log_chance double, gain double, rare array<struct<{_RARE_TOKEN_SCHEMA}>>"
        head_scores = with_computed_columns(
            docs.select("doc_id", "text"), [text_bytes()], schema, create_head_scorer
        )
        head_scores = materialize(
            head_scores.drop("text").withColumn("row", monotonically_increasing_id())
        )
        tail_scores = (
            salted_join(
                head_scores.select("row", inline("rare")),
                self.tail,
                ["token"],
                spread_by=["row"],
                how="left",
            )
            .mapInArrow(
                score_rare_tokens, "row bigint, count bigint, log_chance double"
            )
            .groupBy("row")
            .agg(
                count_if(isnull("count")).alias("unseen"),
                F.sum(log10(1 + col("count") / _SMOOTHING)).alias("rare_gain"),
                F.sum("log_chance").alias("rare_log_chance"),
            )
        )
        oov_log_prob = math.log10(
            _SMOOTHING / (self.train_tokens + _SMOOTHING * (self.distinct_tokens + 1))
        )
        combined_scores = head_scores.drop("rare").join(tail_scores, "row", "left")
        return combined_scores.select(
            "doc_id",
            "n_tokens",
            expr("n_tokens - coalesce(unseen, 0) AS n_known"),
            lit(self.train_tokens).cast("bigint").alias("train_tokens"),
            (
                col("n_tokens") * oov_log_prob + expr("gain + coalesce(rare_gain, 0)")
            ).alias("base_score"),
            (expr("log_chance + coalesce(rare_log_chance, 0)") / math.log(10)).alias(
                "score"
            ),
        )


def train_language_model(
    docs: DataFrame, shape: ModelShape = ModelShape(), steps: int = 2
) -> LanguageModel:
    """Train for one epoch on the ``text`` column. Duplicate rows are all used, and null text is treated as empty.

    Rows are hash-partitioned across ``steps`` rounds. In each round, all tasks run gradient updates on their
    rows from the same starting weights, and the weight deltas are averaged (McDonald et al., NAACL 2010).
    Empty input produces a model with an empty vocabulary and a uniform distribution over slots.
    """
    sc = docs.sparkSession.sparkContext
    vocabulary = materialize(_count_tokens(docs, shape))
    min_count = _min_head_count(vocabulary, shape.head_tokens)
    frequent_tokens = vocabulary.where(col("count") >= min_count)
    tail = vocabulary.where(col("count") < min_count)
    head_vocab = _build_head(frequent_tokens, tail, shape)
    _, band_counts, band_sizes = head_vocab.bands
    tail_token_count = int(band_counts @ band_sizes)
    token_count = int(head_vocab.counts.sum()) + tail_token_count
    vocab_size = len(head_vocab.tokens) + int(band_sizes[band_counts > 0].sum())

    # Order positions by token hash: the join sorts by token and must not feed a trainer positions in sorted order.
    indexed_tail = scan_in_order(
        tail.withColumn("hash", xxhash64("token")), ["slot"], ["count", "hash", "token"]
    )
    tail = materialize(
        indexed_tail.selectExpr("token", "count", "position + 1 AS place")
    )

    head = sc.broadcast(head_vocab)
    weights = shape.new_weights(token_count)
    tail_weights = shape.new_weights(tail_token_count)
    trainer_count = max(
        sc.defaultParallelism,
        docs.select("text").rdd.getNumPartitions() // _PARTITIONS_PER_TRAINER,
    )
    for step in range(steps):
        step_docs = docs.where(pmod(xxhash64("doc_id"), steps) == step).coalesce(
            trainer_count
        )
        broadcast_weights = sc.broadcast(weights)
        _add_mean(
            weights,
            summarize_texts(
                step_docs,
                _WEIGHT_DELTA_SCHEMA,
                partial(_train_head, shape, head, broadcast_weights),
            ),
        )
        broadcast_weights.destroy()
    if tail_token_count:
        rare_tokens = summarize_texts(
            docs, _RARE_TOKEN_SCHEMA, partial(_find_rare_tokens, shape, head)
        )
        # The join needs no salting: in this corpus, every tail token is less frequent than any head token.
        tail_examples = (
            rare_tokens.join(tail, "token")
            .select("slot", "place", *_HISTORY_COLUMNS)
            .coalesce(trainer_count)
        )
        _add_mean(
            tail_weights,
            tail_examples.mapInArrow(
                partial(_train_tail, shape, head, tail_token_count),
                _WEIGHT_DELTA_SCHEMA,
            ),
        )
    return LanguageModel(
        shape,
        head,
        tail,
        *map(sc.broadcast, (weights, tail_weights)),
        token_count,
        vocab_size,
    )


def _build_head(
    frequent_tokens: DataFrame, tail: DataFrame, shape: ModelShape
) -> HeadVocabulary:
    ranked = frequent_tokens.toArrow().sort_by(
        [("count", "descending"), ("token", "ascending")]
    )
    tokens, slots, counts = (
        ranked[name].to_numpy() for name in ("token", "slot", "count")
    )
    ranks = np.arange(len(tokens))
    all_slots = np.arange(shape.slots)
    slots = np.where(ranks < shape.own_slots, ranks, slots)

    tail_histogram = np.stack(
        [
            column.to_numpy()
            for column in tail.groupBy("slot", "count")
            .agg(count("*"))
            .toArrow()
            .columns
        ]
    )
    bands = np.hstack(
        [tail_histogram, [all_slots, np.zeros_like(all_slots), np.ones_like(all_slots)]]
    )
    bands = bands[:, np.lexsort((bands[1], bands[0]))]
    residual_masses = np.bincount(bands[0], bands[2] * (bands[1] + _SMOOTHING))
    # A slot dedicated to a single token has no residual mass.
    dedicated_slots, shared_slots = np.split(
        all_slots, [min(len(tokens), shape.own_slots)]
    )
    masses = np.append(counts + _SMOOTHING, residual_masses[shared_slots])
    leaves, slot_mass, divided = divide_slots(
        shape.width, np.append(slots, shared_slots), masses
    )
    return HeadVocabulary(
        tokens,
        counts,
        np.insert(leaves, len(tokens), dedicated_slots),
        slot_mass,
        divided,
        bands,
    )


def _tokenize_texts(
    texts: list[bytes], shape: ModelShape
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the token hashes (0 for the end token), each token's spelling-based shared slot, and the text offsets."""
    words = Words.split(texts)
    tokens, offsets = words.spaced(words.hashes, 1)
    spelling_keys, _ = words.spaced(
        words.first_bytes(2) << 1 | words.ends_in_letter(), 1
    )
    shared_slots = (mix(spelling_keys) >> 32) * np.uint64(
        shape.slots - shape.own_slots
    ) >> 32
    return tokens.view(np.int64), shared_slots.view(np.int64) + shape.own_slots, offsets


class _TokenBatch(NamedTuple):
    """A batch of tokenized texts. Tokens outside the head have rank -1."""

    hashes: np.ndarray
    ranks: np.ndarray
    slots: np.ndarray
    bounds: np.ndarray

    @classmethod
    def read(
        cls, texts: list[bytes], head_index: pd.Index, shape: ModelShape
    ) -> _TokenBatch:
        hashes, shared_slots, offsets = _tokenize_texts(texts, shape)
        ranks = head_index.get_indexer(hashes)
        return cls(
            hashes,
            ranks,
            np.where((ranks >= 0) & (ranks < shape.own_slots), ranks, shared_slots),
            offsets,
        )

    def events(self, head: HeadVocabulary) -> Events:
        leaves = head.leaves[
            np.where(self.ranks >= 0, self.ranks, len(head.tokens) + self.slots)
        ]
        return replace(Events.of(self.slots, self.hashes, self.bounds), leaves=leaves)

    def rare(self) -> list[np.ndarray]:
        """Return the `_RARE_TOKEN_COLUMNS` arrays for tokens outside the head."""
        rare_indices = np.flatnonzero(self.ranks < 0)
        return [
            self.hashes[rare_indices],
            self.slots[rare_indices],
            *build_histories(self.slots, self.hashes, self.bounds, rare_indices),
        ]


def _tail_events(batch: pa.RecordBatch, tree: RangeTree) -> Events:
    """Build events for rare tokens. Tokens missing from the tail get ``place`` 0, which is reserved for OOV."""
    leaves = (
        tree.first_leaves[batch["slot"].to_numpy()]
        + batch["place"].fill_null(0).to_numpy()
    )
    return Events.after(
        np.stack([batch[name].to_numpy() for name in _HISTORY_COLUMNS]), leaves
    )


def _count_tokens(docs: DataFrame, shape: ModelShape) -> DataFrame:
    def aggregate_counts(
        tokens: np.ndarray, slots: np.ndarray, counts: np.ndarray | None = None
    ) -> np.ndarray:
        codes, unique_tokens = pd.factorize(tokens)
        token_slots = np.empty(len(unique_tokens), np.int64)
        token_slots[codes] = slots
        return np.stack(
            [unique_tokens, token_slots, np.bincount(codes, counts).astype(np.int64)]
        )

    def count_partition_tokens(slices: Iterator[list[bytes]]) -> Iterator[np.ndarray]:
        pending = []
        for texts in slices:
            tokens, slots, _ = _tokenize_texts(texts, shape)
            pending.append(aggregate_counts(tokens, slots))
            if (
                sum(partial_counts.shape[1] for partial_counts in pending)
                >= _PENDING_COUNTS
            ):
                yield aggregate_counts(*np.hstack(pending))
                pending = []
        if pending:
            yield aggregate_counts(*np.hstack(pending))

    partition_counts = summarize_texts(
        docs, "token bigint, slot bigint, count bigint", count_partition_tokens
    )
    return partition_counts.groupBy("token").agg(
        F.min("slot").alias("slot"), F.sum("count").alias("count")
    )


def _min_head_count(vocabulary: DataFrame, head_tokens: int) -> float:
    """Return a count threshold met by at most ``head_tokens`` tokens, using a histogram of a few hundred bins."""
    histogram = vocabulary.groupBy(floor(8 * log2("count")).alias("bin")).agg(
        F.min("count"), count("*")
    )
    min_count, cumulative_size = math.inf, 0
    for _, bin_min, bin_size in sorted(histogram.collect(), reverse=True):
        cumulative_size += bin_size
        if cumulative_size > head_tokens:
            break
        min_count = bin_min
    return min_count


def _find_rare_tokens(
    shape: ModelShape, head: Broadcast, slices: Iterator[list[bytes]]
) -> Iterator[list[np.ndarray]]:
    head_index = pd.Index(head.value.tokens)
    return (_TokenBatch.read(texts, head_index, shape).rare() for texts in slices)


def _train_head(
    shape: ModelShape,
    head: Broadcast,
    weights: Broadcast,
    slices: Iterator[list[bytes]],
) -> Iterator[list]:
    head_index = pd.Index(head.value.tokens)
    events = (
        _TokenBatch.read(texts, head_index, shape).events(head.value)
        for texts in slices
    )
    return _compute_weight_deltas(weights.value, head.value.tree(shape), events)


def _train_tail(
    shape: ModelShape, head: Broadcast, tokens: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    tree = head.value.tail_tree(shape)
    for columns in _compute_weight_deltas(
        shape.new_weights(tokens),
        tree,
        (_tail_events(batch, tree) for batch in batches),
    ):
        yield pa.record_batch(columns, names=["block", "seen", "change"])


def _compute_weight_deltas(
    weights: np.ndarray, tree: SlotTree | RangeTree, batches: Iterator[Events]
) -> Iterator[list]:
    """Train a copy of the weights and yield the delta (``change``) per ``block``, with the token count (``seen``)."""
    model, token_count = MaxEnt(weights, tree), 0
    for events in batches:
        model.learn(events)
        token_count += len(events.leaves)
    if not token_count:
        return
    deltas = model.weights
    deltas -= weights
    for start in range(0, deltas.size, _BLOCKS_PER_BATCH * _BLOCK_WEIGHTS):
        batch_deltas = deltas.ravel()[start:][
            : _BLOCKS_PER_BATCH * _BLOCK_WEIGHTS
        ].astype(np.float16)
        blocks = binary_array(
            batch_deltas,
            np.append(
                np.arange(0, batch_deltas.size, _BLOCK_WEIGHTS), batch_deltas.size
            ),
        )
        yield [
            start // _BLOCK_WEIGHTS + np.arange(len(blocks)),
            np.full(len(blocks), token_count),
            blocks,
        ]


def _add_mean(weights: np.ndarray, deltas: DataFrame) -> None:
    """Average the deltas per ``block``, weighted by each task's token count, and add them to ``weights`` in place."""

    def average_block(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        weighted_sum, total_tokens = 0.0, 0
        for batch in batches:
            for token_count, delta in zip(
                batch["seen"].to_pylist(), batch["change"], strict=True
            ):
                weighted_sum += token_count * np.frombuffer(
                    delta.as_buffer(), np.float16
                ).astype(np.float64)
                total_tokens += token_count
        yield pa.record_batch(
            {
                "block": [key[0].as_py()],
                "change": [(weighted_sum / total_tokens).astype(np.float16).tobytes()],
            }
        )

    mean_deltas = (
        deltas.groupBy("block")
        .applyInArrow(average_block, "block bigint, change binary")
        .rdd
    )
    for block, delta in mean_deltas.collect():
        weights.ravel()[block * _BLOCK_WEIGHTS :][:_BLOCK_WEIGHTS] += np.frombuffer(
            delta, np.float16
        )
    # Delete the shuffle files now, or every task's copy of the weights stays on disk until the JVM runs a GC.
    mean_deltas.cleanShuffleDependencies(blocking=True)
