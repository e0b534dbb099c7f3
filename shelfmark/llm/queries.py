"""Queries that run each corpus operator with production settings on a full table in a directory of Parquet tables."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from shelfmark.llm.decontamination import find_contamination
from shelfmark.llm.exact_search import exact_top_k, quantize
from shelfmark.llm.html_extraction import extract_main_text
from shelfmark.llm.importance import select_by_quality
from shelfmark.llm.jaccard_join import jaccard_components
from shelfmark.llm.language_model import train_language_model
from shelfmark.llm.line_dedup import drop_site_boilerplate
from shelfmark.llm.packing import cut_into_pieces, place_pieces
from shelfmark.llm.token_store import TokenStore, write_token_store
from shelfmark.llm.toxicity import (
    DEFAULT_THRESHOLD,
    flag_by_language,
    tune_language_thresholds,
    train_toxicity_model,
)
from shelfmark.scratch import materialize, output_folder
from shelfmark.sources.inputs import get_input_location, repartition_if_small

SEQUENCE_TOKENS = 1024
END_ID = 0


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    location = get_input_location(spark, data_dir, table)
    return repartition_if_small(spark.read.parquet(location.uri), location.size())


def default_tokenizer() -> str:
    """Return the path of the byte-level BPE tokenizer in the directory set by the ``TOKENIZER_DIR`` env variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a language model on 80% of the documents, then score all documents with it and a unigram baseline."""
    docs = read_table(spark, data_dir, "documents")
    scores = train_language_model(docs.filter(~_is_held_out(5))).score(docs)
    return scores.select(
        "doc_id", _is_held_out(5).alias("held_out"), *scores.columns[1:]
    )


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page, using the consensus content path of its host's pages."""
    extracted = extract_main_text(read_table(spark, data_dir, "pages"))
    return extracted.selectExpr(
        "page_id", "url", "text", "bigint(length(text)) AS n_chars", "content_path"
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose sets of three-word shingles have a Jaccard similarity of at least 0.9."""
    return jaccard_components(
        read_table(spark, data_dir, "documents"), shingle_words=3, threshold=0.9
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document's 10-gram overlap with the benchmark: words covered and benchmark items matched."""
    contamination = find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return contamination.selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
    )


def quality_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Importance-weight documents against those labelled good, and sample the estimated number of good documents."""
    sampled = select_by_quality(
        read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    )
    return sampled.selectExpr("doc_id", "log_weight", "selected AS keep")


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Pack the documents into 1,024-token sequences and return each piece's position and token id checksum."""
    return packing_layout(read_table(spark, data_dir, "documents"), tokenizer_path)


def packing_layout(docs: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Compute the `packed_pieces` output for any DataFrame of documents."""
    pieces = cut_into_pieces(
        docs, tokenizer_path or default_tokenizer(), SEQUENCE_TOKENS, END_ID
    )
    checksums = pieces.selectExpr(
        "doc_id", "start", "length", "crc32(ids) AS ids_crc32", "doc_tokens"
    )
    return place_pieces(checksums, SEQUENCE_TOKENS)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a toxicity model on two thirds of the labels, score all documents, and flag by per-language threshold."""
    docs = read_table(spark, data_dir, "documents")
    train_labels = read_table(spark, data_dir, "labels").filter(~_is_held_out(3))
    scored = materialize(
        train_toxicity_model(docs, train_labels)
        .score(docs)
        .select("doc_id", "lang", "score")
    )
    return flag_by_language(
        scored, tune_language_thresholds(scored, train_labels)
    ).select(
        "doc_id",
        _is_held_out(3).alias("held_out"),
        "score",
        (col("score") >= DEFAULT_THRESHOLD).cast("int").alias("predicted"),
        "threshold",
        "flagged",
    )


def stored_token_ids(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Write the documents' token ids to a token store, read them back by document id, and return their checksums."""
    docs = read_table(spark, data_dir, "documents")
    store = write_token_store(
        docs,
        output_folder(spark, output_dir),
        tokenizer_path or default_tokenizer(),
        END_ID,
    )
    return (
        TokenStore.open(store.uri)
        .fetch(docs)
        .selectExpr("doc_id", "start", "n_tokens", "crc32(ids) AS ids_crc32")
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 10 other embeddings by inner product for every 100th id, after quantizing to steps of 1/1024."""
    embeddings = read_table(spark, data_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", quantize(col("embedding"), 1024).alias("vector")
    )
    return exact_top_k(
        vectors.filter("vec_id % 100 = 0").withColumnRenamed("vec_id", "query_id"),
        vectors,
        k=10,
    )


def texts_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that appear in more than 1% of the documents from the same source."""
    cleaned = drop_site_boilerplate(
        read_table(spark, data_dir, "documents"), host="source"
    )
    return cleaned.select("doc_id", "source", "text", "n_lines", "n_dropped")


def _is_held_out(num_folds: int) -> Column:
    return (crc32(col("doc_id").cast("string").cast("binary")) % num_folds).eqNullSafe(
        1
    )
