"""Pipeline that turns raw documents into packed training sequences.

Each stage consumes the previous stage's output, and all but the last return documents.
``sf_dir`` contains the Parquet tables ``documents``, ``labels`` and ``benchmark``.

Input may contain nulls, empty or very long texts, and duplicate rows; each stage documents how it
handles them. Extra columns pass through unchanged, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct, when

from shelfmark.llm.decontamination import decontaminate
from shelfmark.llm.importance import select_by_quality
from shelfmark.llm.jaccard_join import drop_near_duplicates
from shelfmark.llm.line_dedup import drop_site_boilerplate
from shelfmark.llm.packing import assemble_sequences, cut_into_pieces, place_pieces
from shelfmark.llm.queries import (
    END_ID,
    SEQUENCE_TOKENS,
    default_tokenizer,
    packing_layout,
    read_table,
)
from shelfmark.locations import Location
from shelfmark.scratch import materialize, scratch_scope
from shelfmark.sources.tables import SnapshotTable


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Select documents by importance resampling, using those labelled good as the target distribution.

    Null and empty texts get a neutral weight. Duplicate rows are kept or dropped together.
    """
    sampled_df = select_by_quality(
        _select_with_row_struct(docs, "doc_id", "text"),
        read_table(spark, sf_dir, "labels"),
    )
    return sampled_df.filter("selected").select("row.*")


def drop_boilerplate_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove lines repeated within a source and recompute ``n_chars`` for modified texts.

    Rows are retained even if all their lines are removed. Rows with a null text or source are unchanged.
    """
    cleaned_df = drop_site_boilerplate(
        _select_with_row_struct(docs, "doc_id", "text", "source"), host="source"
    )
    n_chars = when(col("n_dropped") > 0, length("text")).otherwise(col("row.n_chars"))
    row = col("row").withField("text", col("text")).withField("n_chars", n_chars)
    return cleaned_df.select(row.alias("row")).select("row.*")


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by Jaccard similarity >= 0.8 on five-word shingles, keeping the smallest id per group.

    Identical rows collapse to one. Documents with no words or a null id are never treated as duplicates.
    """
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def drop_contaminated_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows that share a word 10-gram with a benchmark item. Null and empty texts are retained."""
    return decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows into 1,024-token sequences and return the layout. Null or empty text yields only the end token."""
    return packing_layout(docs)


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("line_dedup", drop_boilerplate_lines),
    ("jaccard_join", keep_one_of_near_duplicates),
    ("decontamination", drop_contaminated_documents),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents, materializing each result as Parquet in the shared scratch directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def prepare_corpus(spark: SparkSession, sf_dir: str, output_dir: str) -> DataFrame:
    """Build the training sequences: one row per ``sequence_id`` with padded ``ids`` and piece ``lengths``.

    The sequences and each earlier stage's output are saved as tables under ``output_dir``.
    Stages whose table already exists are skipped, so an interrupted job resumes where it stopped;
    use a new directory for different input. A stage's scratch space is freed once its table is written.
    """
    df = read_table(spark, sf_dir, "documents")
    for name, stage in [*STAGES[:-1], ("sequences", _build_padded_sequences)]:
        table = SnapshotTable(Location(spark, output_dir) / name)
        if not table.exists():
            with scratch_scope(spark):
                table.replace(stage(spark, df, sf_dir))
        df = table.read()
    return df


def _build_padded_sequences(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    pieces_df = cut_into_pieces(docs, default_tokenizer(), SEQUENCE_TOKENS, END_ID)
    return assemble_sequences(
        place_pieces(pieces_df, SEQUENCE_TOKENS), SEQUENCE_TOKENS, END_ID
    )


def _select_with_row_struct(docs: DataFrame, *input_cols: str) -> DataFrame:
    """Select ``input_cols`` plus a ``row`` struct of all columns, so operator output cannot overwrite the originals."""
    return docs.select(struct("*").alias("row"), *input_cols)
