"""Select text similar to a target corpus via importance resampling (Xie et al., NeurIPS 2023).

The target and raw corpora are each modeled as a bag of hashed unigrams and bigrams. A document's
weight is its per-passage likelihood ratio under the two models. Adding Gumbel noise to the log weights
and taking the top k samples k documents without replacement, in proportion to their weights.
"""

import math
from collections.abc import Iterator

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    floor,
    lit,
    log,
    shiftright,
    shiftrightunsigned,
    xxhash64,
)

from shelfmark.llm.arrays import row_sums
from shelfmark.llm.batches import summarize_texts, text_bytes, with_computed_columns
from shelfmark.llm.words import SPLIT_KEEP_PUNCTUATION, Words, ngram_hashes
from shelfmark.operators.lookups import Lookup
from shelfmark.scratch import materialize, materialize_measured

BUCKET_BITS = 14

# Average pseudocount per bucket, used to smooth the target model toward the raw model.
_PRIOR_PER_BUCKET = 2
_REPEATED_WORD = 1
# Log weights of longer texts are normalized to this many tokens to avoid length bias.
_PASSAGE_TOKENS = 256
# Sampling keys are quantized to integers so radix selection can find the exact k-th largest.
_KEY_STEPS = 1 << 24
_DIGIT_BITS = 16
# Fraction of documents labeled bad that are assumed to rank below nearly all good ones.
_CLEARLY_BAD_THRESHOLD = 0.8


def importance_resample(
    docs: DataFrame,
    target: DataFrame,
    k: int,
    seed: int = 0,
    bucket_bits: int = BUCKET_BITS,
) -> DataFrame:
    """Add each document's ``log_weight`` relative to ``target`` and a ``selected`` flag for the k sampled rows.

    Both models are fit on all their texts, without truncation. Tokens are words and runs of
    punctuation. A word that repeats the previous one maps to a special token, since hashing would
    otherwise hide the repetition.

    The log weight is 0 for null and empty texts, and for all texts if the target is empty. The noise
    is determined by ``seed``, ``doc_id`` (which may be null) and ``text``, so retries select the same
    rows. Rows tied with the k-th, such as its duplicates, are also selected. If there are at most k
    rows, all are selected.
    """
    weighted = _with_log_weights(docs, target, bucket_bits)
    return _flag_top_k(
        weighted, materialize(weighted.select(_sampling_key(seed))), k, seed
    )


def select_by_quality(
    docs: DataFrame, labels: DataFrame, keep_share: float | None = None, seed: int = 0
) -> DataFrame:
    """Resample as in `importance_resample`, targeting documents labeled 1 in ``labels`` (``doc_id``, ``quality``).

    ``keep_share`` defaults to the estimated fraction of good documents. The estimate errs toward
    keeping too many, even if bad documents are heavily overrepresented in the labels. Null labels
    are ignored, and the lowest label is used if an ID has several. If none are labeled bad, the
    default selects all documents.
    """
    doc_labels = (
        labels.filter("quality IS NOT NULL")
        .groupBy("doc_id")
        .agg(expr("min(quality) = 1 AS is_good"))
    )
    label_lookup = Lookup.store(doc_labels)
    target = label_lookup.join(
        docs.select("doc_id", "text"), ["doc_id"], spread_by=["text"]
    ).filter("is_good")
    weighted = _with_log_weights(docs, target, BUCKET_BITS)
    keys, metrics = materialize_measured(
        weighted.select("doc_id", _sampling_key(seed)), count=F.count("*")
    )
    if keep_share is None:
        keep_share = 1 - _estimate_min_bad_fraction(
            keys,
            label_lookup.join(keys, ["doc_id"], spread_by=["key"]),
            metrics["count"],
        )
    return _flag_top_k(weighted, keys, math.ceil(keep_share * metrics["count"]), seed)


def _with_log_weights(
    docs: DataFrame, target: DataFrame, bucket_bits: int
) -> DataFrame:
    raw_counts, target_counts = (
        _count_ngrams(corpus, bucket_bits) for corpus in (docs, target)
    )
    raw_probs = (raw_counts + 1) / (raw_counts + 1).sum()
    prior = _PRIOR_PER_BUCKET * len(raw_counts)
    log_ratios = np.log(
        (target_counts / raw_probs + prior) / (target_counts.sum() + prior)
    )

    def compute(texts: list[bytes]) -> tuple:
        unigrams, bigrams, bounds = _hash_ngrams(texts, bucket_bits)
        num_passages = np.maximum(np.diff(bounds) / _PASSAGE_TOKENS, 1)
        return (
            row_sums(log_ratios[unigrams] + log_ratios[bigrams], bounds) / num_passages,
        )

    return with_computed_columns(
        docs, [text_bytes()], "log_weight double", lambda: compute
    )


def _sampling_key(seed: int) -> Column:
    """Return the log weight plus Gumbel noise, quantized to an integer."""
    uniform = (
        shiftrightunsigned(xxhash64(lit(seed), "doc_id", "text"), 12) + 0.5
    ) / 2.0**52
    return floor((col("log_weight") - log(-log(uniform))) * _KEY_STEPS).alias("key")


def _flag_top_k(weighted: DataFrame, keys: DataFrame, k: int, seed: int) -> DataFrame:
    # Recomputing the weights is cheaper than joining the keys back to the documents.
    return weighted.withColumn(
        "selected",
        _sampling_key(seed) >= _kth_largest(keys, k) if k > 0 else lit(False),
    )


def _estimate_min_bad_fraction(
    keys: DataFrame, labeled_keys: DataFrame, num_docs: int
) -> float:
    """Return the lower of two estimates of the bad-document fraction, each reduced by two standard errors.

    The first is the bad fraction among labeled documents. The second is rank-based and robust to
    label imbalance: a key at a given quantile of the documents labeled bad is at about the same
    quantile of all bad documents.
    """
    num_labeled, num_bad = labeled_keys.selectExpr(
        "count(*)", "count_if(NOT is_good)"
    ).first()
    if not num_bad:
        return 0
    num_clearly_bad = math.ceil(_CLEARLY_BAD_THRESHOLD * num_bad)
    cutoff = _kth_largest(
        labeled_keys.filter("NOT is_good"), num_bad - num_clearly_bad + 1
    )
    cutoff = (
        labeled_keys.filter(~col("is_good") & (col("key") >= cutoff))
        .agg(F.min("key"))
        .first()[0]
    )
    quantile = num_clearly_bad / (num_bad + 1)
    rank_estimate = (
        keys.filter(col("key") <= cutoff).count()
        / num_docs
        / min(quantile + _margin_of_error(quantile, num_bad), 1)
    )
    return min(
        num_bad / num_labeled - _margin_of_error(num_bad / num_labeled, num_labeled),
        rank_estimate,
    )


def _margin_of_error(proportion: float, sample_size: int) -> float:
    return 2 * math.sqrt(proportion * (1 - proportion) / sample_size)


def _hash_ngrams(
    texts: list[bytes], bucket_bits: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the hash buckets of the unigram and bigram ending at each token, plus the text boundaries."""
    words = Words.split(texts, SPLIT_KEEP_PUNCTUATION)
    tokens = words.hashes
    first_token_idx = words.bounds[:-1][words.counts > 0]
    is_repeat = tokens == np.roll(tokens, 1)
    is_repeat[first_token_idx] = False
    tokens = np.where(is_repeat, np.uint64(_REPEATED_WORD), tokens)
    unigrams = ngram_hashes(tokens, 1)
    bigrams = ngram_hashes(np.append(np.uint64(0), tokens), 2)
    bigrams[first_token_idx] = ~unigrams[first_token_idx]
    shift = 64 - bucket_bits
    return (
        (unigrams >> shift).view(np.int64),
        (bigrams >> shift).view(np.int64),
        words.bounds,
    )


def _count_ngrams(docs: DataFrame, bucket_bits: int) -> np.ndarray:
    num_buckets = 1 << bucket_bits

    def count_buckets(batches: Iterator[list[bytes]]) -> Iterator[tuple]:
        counts = np.zeros(num_buckets, np.int64)
        for texts in batches:
            unigrams, bigrams, _ = _hash_ngrams(texts, bucket_bits)
            counts += np.bincount(unigrams, minlength=num_buckets) + np.bincount(
                bigrams, minlength=num_buckets
            )
        yield np.flatnonzero(counts), counts[counts > 0]

    totals = (
        summarize_texts(docs, "bucket bigint, count bigint", count_buckets)
        .groupBy("bucket")
        .sum("count")
        .toArrow()
    )
    return np.bincount(totals[0].to_numpy(), totals[1].to_numpy(), num_buckets)


def _kth_largest(keys: DataFrame, k: int) -> int:
    """Return a cutoff met by exactly the top k ``key`` values and their ties, in at most four radix-select passes."""
    for shift in range(64 - _DIGIT_BITS, -1, -_DIGIT_BITS):
        prefix_col = shiftright("key", shift)
        for prefix, count in sorted(
            keys.groupBy(prefix_col).count().collect(), reverse=True
        ):
            if count >= k:
                break
            k -= count
        else:
            return -(1 << 63)
        if count == k:
            break
        keys = keys.filter(prefix_col == prefix)
    return prefix << shift
