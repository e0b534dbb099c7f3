"""Synthetic test documents and reference implementations of the corpus operators."""

import os
import re
import string
from collections.abc import Iterable
from fractions import Fraction
from functools import cache
from itertools import combinations
from pathlib import Path
from random import Random

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from tests.support import make_df

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

# Column names that the operators use internally, and one that needs quoting.
INTERNAL_COLUMN_NAMES = (
    "row",
    "_row",
    "_salt",
    "computed",
    "Computed_",
    "key",
    "count",
    "lines",
    "is_kept",
    "host",
    "a.b",
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "one",
    "Two WORDS É\x00x",
    "a\r\n\r\nb\x0bc\x0cd",
    "𝒳 日本語 " * 3,
    "x" * 5_000,
]

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def generate_text(
    rng: Random, num_words: int, prefix: str = "w", vocabulary: int = 2_000
) -> str:
    return " ".join(
        f"{prefix}{int(vocabulary ** rng.random())}" for _ in range(num_words)
    )


def make_documents_df(
    spark: SparkSession, rows: Iterable[tuple], num_partitions: int = 2
) -> DataFrame:
    """Build a DataFrame from tuples of ``doc_id`` and ``text``, optionally followed by ``lang`` and ``source``."""
    records = (dict(zip(("doc_id", "text", "lang", "source"), row)) for row in rows)
    df = make_df(
        spark,
        (record | {"n_chars": len(record["text"] or "")} for record in records),
        DOCUMENT_SCHEMA,
    )
    return df.repartition(num_partitions, "doc_id")


def with_conflicting_columns(df: DataFrame, *extra_columns: str) -> DataFrame:
    return df.withColumns(
        {name: lit("mine") for name in (*INTERNAL_COLUMN_NAMES, *extra_columns)}
    )


def assert_conflicting_columns_preserved(
    result_df: DataFrame, *extra_columns: str
) -> None:
    table = result_df.toArrow()
    assert {
        value
        for name in (*INTERNAL_COLUMN_NAMES, *extra_columns)
        for value in table[name].to_pylist()
    } == {"mine"}


def read_sample_table(data_dir: str, name: str) -> pa.Table:
    return pq.read_table(Path(data_dir) / f"{name}.parquet")


def run_sql(sql: str, data_dir: str, **overrides: pa.Table) -> pa.Table:
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark", "embeddings"):
            connection.register(
                name,
                (
                    overrides[name]
                    if name in overrides
                    else read_sample_table(data_dir, name)
                ),
            )
        return connection.sql(sql).to_arrow_table()


def tokenize_words(text: str | None, pattern: str = r"[^\x20\x09-\x0D]+") -> list[str]:
    return re.findall(pattern, (text or "").translate(_LOWER))


def build_shingles(text: str | None, shingle_size: int) -> set[tuple]:
    words = tokenize_words(text)
    return {
        tuple(words[start : start + shingle_size])
        for start in range(max(len(words) - shingle_size + 1, bool(words)))
    }


def compute_expected_components(
    rows: list[tuple], shingle_size: int, threshold: str
) -> list[tuple]:
    """Compute connected components of ``(doc_id, text)`` rows by brute-force pairwise Jaccard similarity."""
    shingle_sets = [
        (doc_id, build_shingles(text, shingle_size)) for doc_id, text in rows
    ]
    labels, min_similarity = {doc_id: doc_id for doc_id, _ in rows}, Fraction(threshold)
    for (left_id, left), (right_id, right) in combinations(shingle_sets, 2):
        if (
            left
            and None not in (left_id, right_id)
            and labels[left_id] != labels[right_id]
        ):
            overlap = len(left & right)
            if (
                overlap
                and Fraction(overlap, len(left) + len(right) - overlap)
                >= min_similarity
            ):
                min_label, max_label = sorted((labels[left_id], labels[right_id]))
                labels = {
                    doc_id: min_label if label == max_label else label
                    for doc_id, label in labels.items()
                }
    return [
        (doc_id, len(shingles), labels[doc_id]) for doc_id, shingles in shingle_sets
    ]


def tokenizer_path(name: str = "byte_bpe_50k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def encode_token_ids(text: str | None, name: str = "byte_bpe_50k.json") -> list[int]:
    return [*_tokenizer(name).encode(text or "", add_special_tokens=False).ids, 0]


@cache
def _tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(tokenizer_path(name))
