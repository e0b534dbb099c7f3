"""Persistent search indexes that are reused across searches."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from shelfmark.functions.vectors import is_valid_vector
from shelfmark.locations import Location
from shelfmark.operators.bm25 import KeywordSearch
from shelfmark.operators.documents import current_texts, split_into_chunks
from shelfmark.operators.fusion import reciprocal_rank_fusion, union_ranked_lists
from shelfmark.operators.keyword_index import KeywordIndex, Vocabulary, count_terms
from shelfmark.operators.nearest import VectorSearch
from shelfmark.plans.indexing import load_embeddings
from shelfmark.plans.retrieval import look_up
from shelfmark.schemas import GOLD_GROUP_KEYS
from shelfmark.scratch import scratch_scope
from shelfmark.sources.folders import VersionedFolder
from shelfmark.sources.growing_table import UpsertTable
from shelfmark.sources.tables import BatchTable, SnapshotTable

_PASSAGE_IDS = ("passage_id",)
_CHUNK_IDS = ("book_id", "chunk_index")
_KEYWORD_TABLES = ("counts", "terms", "postings")
_KEYWORD_METADATA_FILE = "keywords.json"
_EPOCH = date(1970, 1, 1)


def save_keyword_index(index: KeywordIndex, folder: Location) -> None:
    """Write an index's per-passage term counts, vocabulary and weighted postings to a new folder."""
    postings = index.weighted_postings().sortWithinPartitions("term")
    for name, df in zip(
        _KEYWORD_TABLES, (index.passages, index.vocabulary.terms, postings), strict=True
    ):
        SnapshotTable(folder / name).replace(df)
    statistics = {
        name: value for name, value in vars(index.vocabulary).items() if name != "terms"
    }
    (folder / _KEYWORD_METADATA_FILE).write_json(
        {"ids": index.ids, "lowercase": index.lowercase, "statistics": statistics}
    )


def open_keyword_index(folder: Location) -> KeywordIndex:
    """Load an index written by `save_keyword_index` without triggering a Spark job."""
    counts, terms, postings = (
        SnapshotTable(folder / name).read() for name in _KEYWORD_TABLES
    )
    metadata = (folder / _KEYWORD_METADATA_FILE).read_json()
    vocabulary = Vocabulary(terms, **metadata["statistics"])
    return KeywordIndex(
        counts,
        vocabulary,
        tuple(metadata["ids"]),
        metadata["lowercase"],
        postings.drop("weight"),
    )


class PassageIndex:
    """Passages with their metadata, unit vectors and keyword index, all replaced atomically."""

    def __init__(self, location: Location):
        self._versions = VersionedFolder(location)

    def build(self, passages: DataFrame) -> None:
        """Create or replace the index. Searches use the previous version until the build completes."""
        with self._versions.replacing() as folder, scratch_scope(passages.sparkSession):
            SnapshotTable(folder / "passages").replace(passages.drop("embedding"))
            vectors = passages.select(*_PASSAGE_IDS, "embedding")
            load_embeddings(
                vectors,
                SnapshotTable(folder / "collection"),
                SnapshotTable(folder / "quarantine"),
            )
            save_keyword_index(
                KeywordIndex.build(passages, _PASSAGE_IDS, "passage_text"), folder
            )

    def search(self, questions: DataFrame, top_k: int = 5) -> DataFrame:
        """Fuse each question's top cosine and BM25 results, and join the passage text and metadata.

        Questions without a valid ``embedding`` use keyword search only. Raises if the index
        is missing or incomplete.
        """
        folder = self._versions.current(
            "passages", "collection", *_KEYWORD_TABLES, _KEYWORD_METADATA_FILE
        )
        vectors = (
            SnapshotTable(folder / "collection")
            .read()
            .withColumnRenamed("unit_vector", "embedding")
        )
        embedded = questions.filter(is_valid_vector(col("embedding")))
        dense_results = VectorSearch(_PASSAGE_IDS, top_k, cosine=True).search(
            embedded, vectors
        )
        keyword_results = KeywordSearch(open_keyword_index(folder), top_k).search(
            questions
        )
        fused = reciprocal_rank_fusion(
            union_ranked_lists(dense_results, keyword_results, _PASSAGE_IDS),
            _PASSAGE_IDS,
        ).drop("entries")
        enriched = look_up(
            fused, SnapshotTable(folder / "passages").read(), _PASSAGE_IDS
        )
        return enriched.select(
            *fused.columns, "passage_text", "book_id", *GOLD_GROUP_KEYS
        )


class BookIndex:
    """A keyword index over the chunks of each book's latest text, updated incrementally in batches.

    Each text is chunked and tokenized once, at ingestion. Every revision changes the corpus
    statistics, so each search recomputes them from the stored term counts.
    """

    def __init__(self, location: Location):
        self._chunks = UpsertTable(location, "book_id")

    def apply(self, texts: DataFrame, batch: int) -> None:
        """Replace the chunks of each book in the batch, idempotently. The texts must be newer than all earlier ones."""
        latest = current_texts(texts.drop(*GOLD_GROUP_KEYS)).drop("written_at")
        term_counts = count_terms(
            split_into_chunks(latest),
            [*_CHUNK_IDS, "chunk_id", "chunk_text"],
            "chunk_text",
        )
        # Add a placeholder row per book so the upsert also removes the chunks of withdrawn books.
        book_ids = texts.select("book_id").distinct()
        self._chunks.upsert(
            term_counts.unionByName(book_ids, allowMissingColumns=True), batch
        )

    def search(self, questions: DataFrame, top_k: int = 5) -> DataFrame:
        """Return the top matching books per question, each with its best chunk."""
        chunks = self._chunks.read_in_place().filter("counts IS NOT NULL")
        term_counts = chunks.select(*_CHUNK_IDS, "passage_length", "counts")
        index = KeywordIndex(term_counts, Vocabulary.of(term_counts), _CHUNK_IDS)
        results = KeywordSearch(index, top_k, best_per=["book_id"]).search(questions)
        enriched = look_up(
            results, chunks.select(*_CHUNK_IDS, "chunk_id", "chunk_text"), _CHUNK_IDS
        )
        return enriched.select(
            "question_id", "rank", "book_id", "chunk_id", "chunk_text", "score"
        )


def refresh_weekly(
    texts: DataFrame, questions: DataFrame, folder: Location, top_k: int = 5
) -> DataFrame:
    """Apply each pending week of texts to a `BookIndex`, search it, and return the results for all weeks.

    Weeks start on Monday. A week is complete once its results are written; late-arriving texts for it are ignored.
    """
    index = BookIndex(folder / "book_index")
    results_table = BatchTable(folder / "weekly_results", "day")
    columns = results_table.declare(
        "question_id bigint, rank int, book_id bigint, chunk_id string, chunk_text string, score double"
    ).names
    completed_weeks = set(results_table.numbers())
    for (week_start,) in sorted(
        texts.selectExpr("trunc(date(written_at), 'week')").distinct().collect()
    ):
        if (epoch_day := (week_start - _EPOCH).days) not in completed_weeks:
            week_filter = f"written_at >= TIMESTAMP_NTZ '{week_start}' AND written_at < TIMESTAMP_NTZ '{week_start + timedelta(7)}'"
            with scratch_scope(texts.sparkSession):
                index.apply(texts.filter(week_filter), epoch_day)
                results_table.append(index.search(questions, top_k), epoch_day)
    return results_table.read().selectExpr(
        "date_from_unix_date(int(day)) AS week_start", *columns
    )
