"""The keyword index: term frequencies per passage, and a vocabulary with Okapi BM25 statistics."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    expr,
    lit,
    ln,
    octet_length,
    sort_array,
    when,
)

from shelfmark.functions.text import has_word, tokens
from shelfmark.operators.skew import salted_join
from shelfmark.scratch import materialize, materialize_measured

# BM25 parameters: term frequency saturation, length normalization, and the fraction of the mean idf
# that replaces a negative idf.
K1, B, EPSILON = 1.5, 0.75, 0.25

# Broadcast threshold for terms. Each term's size is estimated as its byte length plus a fixed overhead.
BROADCAST_BYTES = 32 << 20
BYTES_PER_TERM = 64


def tf_saturation(tf: Column, passage_length: Column, mean_length: float) -> Column:
    """Compute the length-normalized BM25 term frequency factor that multiplies a term's idf."""
    return (K1 + 1) / (1 + K1 * (1 - B + B * passage_length / mean_length) / tf)


def count_terms(
    texts: DataFrame, id_cols: Sequence[str], text_col: str, lowercase: bool = True
) -> DataFrame:
    """Compute ``passage_length`` and a map of term ``counts`` for each text that has tokens, without a shuffle."""
    # Run-length encode the sorted tokens: a term's count is the distance between consecutive run starts.
    starts_sql = "filter(sequence(0, size(sorted)), i -> get(sorted, i) IS DISTINCT FROM get(sorted, i - 1))"
    runs_sql = "transform(slice(starts, 2, size(starts)), (stop, run) -> struct(sorted[stop - 1], stop - starts[run]))"
    return (
        texts.filter(has_word(col(text_col)))
        .select(*id_cols, sort_array(tokens(col(text_col), lowercase)).alias("sorted"))
        .selectExpr("*", f"{starts_sql} AS starts")
        .selectExpr(
            *id_cols,
            "size(sorted) AS passage_length",
            f"map_from_entries({runs_sql}) AS counts",
        )
    )


def build_postings(term_counts: DataFrame) -> DataFrame:
    """Explode `count_terms` output into one row per passage and ``term``, with ``tf`` and a 0-based ``term_no``."""
    # The maps are never empty. The outer explode only stops the optimizer from recomputing the counts to check that.
    return term_counts.selectExpr(
        "*", "posexplode_outer(counts) AS (term_no, term, tf)"
    ).drop("counts")


@dataclass(frozen=True)
class Vocabulary:
    """Corpus statistics for BM25 scoring.

    ``terms`` has one row per ``term`` with its ``df``, ``occurrences`` and ``idf``, whether the idf was
    ``floored``, and ``ceiling``, an upper bound on its tf saturation across all passages.
    """

    terms: DataFrame
    corpus_size: int
    mean_length: float
    term_bytes: int
    posting_bytes: int

    @classmethod
    def of(cls, term_counts: DataFrame) -> Vocabulary:
        """Build the vocabulary by aggregating the output of `count_terms` in one pass."""
        term_bytes = octet_length("term") + BYTES_PER_TERM
        terms, totals = materialize_measured(
            build_postings(term_counts)
            .groupBy("term")
            .agg(
                count("*").alias("df"),
                F.sum("tf").alias("occurrences"),
                expr("count_if(term_no = 0) AS opened"),
                F.max("tf").alias("highest_tf"),
                expr("min(passage_length / tf) AS closest_spacing"),
            ),
            passages=F.sum("opened"),
            tokens=F.sum("occurrences"),
            term_bytes=F.sum(term_bytes),
            posting_bytes=F.sum(term_bytes * col("df")),
        )
        corpus_size = totals["passages"]
        mean_length = totals["tokens"] / corpus_size if corpus_size else 1.0
        doc_freq = col("df")
        max_tf = col("highest_tf")
        raw_idf = ln((corpus_size - doc_freq + 0.5) / (doc_freq + 0.5))
        idf_floor = terms.agg(avg(raw_idf) * EPSILON).first()[0]
        is_floored = 2 * doc_freq > corpus_size
        term_stats = terms.select(
            "term",
            "df",
            "occurrences",
            when(is_floored, idf_floor).otherwise(raw_idf).alias("idf"),
            is_floored.alias("floored"),
            tf_saturation(max_tf, max_tf * col("closest_spacing"), mean_length).alias(
                "ceiling"
            ),
        )
        return cls(
            term_stats,
            corpus_size,
            mean_length,
            totals["term_bytes"],
            totals["posting_bytes"],
        )

    def describe(self, rows: DataFrame, id_cols: Sequence[str]) -> DataFrame:
        """Inner join the term statistics on ``term``. ``id_cols`` distinguish a term's rows for salting."""
        if self.term_bytes <= BROADCAST_BYTES:
            return rows.join(broadcast(self.terms), "term")
        return salted_join(rows, self.terms, ["term"], spread_by=id_cols)

    def as_table(self) -> DataFrame:
        """Return the term statistics with ``corpus_size`` and ``mean_length`` as constant columns."""
        corpus_stats = {
            "corpus_size": lit(self.corpus_size).cast("bigint"),
            "mean_length": lit(self.mean_length),
        }
        return self.terms.drop("ceiling").withColumns(corpus_stats)


@dataclass(frozen=True)
class KeywordIndex:
    """Per-passage term counts and their vocabulary. The ``ids`` columns identify a passage and break ties (ascending)."""

    passages: DataFrame
    vocabulary: Vocabulary
    ids: tuple[str, ...]
    lowercase: bool = True
    stored_postings: DataFrame | None = None

    @classmethod
    def build(
        cls,
        corpus: DataFrame,
        id_cols: Sequence[str],
        text_col: str,
        lowercase: bool = True,
    ) -> KeywordIndex:
        """Build an index on ``text_col``. Rows with no tokens are excluded from the corpus."""
        passages = materialize(count_terms(corpus, id_cols, text_col, lowercase))
        return cls(passages, Vocabulary.of(passages), tuple(id_cols), lowercase)

    @property
    def postings(self) -> DataFrame:
        """One row per passage and ``term``, with the passage ids, ``passage_length`` and ``tf``."""
        return (
            build_postings(self.passages)
            if self.stored_postings is None
            else self.stored_postings
        )

    def weighted_postings(self) -> DataFrame:
        """Return the inverted index: one row per term and passage, with its BM25 ``weight``."""
        weight = col("idf") * tf_saturation(
            col("tf"), col("passage_length"), self.vocabulary.mean_length
        )
        postings = self.vocabulary.describe(self.postings, self.ids)
        return postings.select(
            "term", *self.ids, "tf", "passage_length", weight.alias("weight")
        )
