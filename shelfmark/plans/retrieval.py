"""End-to-end retrieval: vector search, keyword search, rank fusion and reranking."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, count, expr

from shelfmark.functions.vectors import is_valid_vector
from shelfmark.operators.answers import cite_passages
from shelfmark.operators.bm25 import KeywordSearch
from shelfmark.operators.documents import current_texts, split_into_chunks
from shelfmark.operators.encoders import Encoder, hashing_encoder
from shelfmark.operators.fusion import (
    RANK_CONSTANT,
    reciprocal_rank_fusion,
    union_ranked_lists,
)
from shelfmark.operators.keyword_index import KeywordIndex
from shelfmark.operators.lookups import Lookup
from shelfmark.operators.nearest import VectorSearch
from shelfmark.operators.rerank import PairScorer, coverage_scorer, rerank
from shelfmark.operators.skew import salted_join
from shelfmark.schemas import GOLD_GROUP_KEYS
from shelfmark.scratch import materialize

_PASSAGE_IDS = ("passage_id",)


@dataclass(frozen=True)
class Retriever:
    """A hybrid retriever configured with an encoder, a reranking scorer and a candidate list size.

    If no ``scorer`` is given, reranking uses `coverage_scorer` with the searched corpus's statistics.
    """

    encoder: Encoder = hashing_encoder
    scorer: PairScorer | None = None
    top_k: int = 5

    def retrieve(
        self,
        collection: DataFrame,
        id_columns: Sequence[str],
        questions: DataFrame,
        keep: int,
    ) -> DataFrame:
        """Return the top ``keep`` chunks per question from a collection embedded with this encoder."""
        index = KeywordIndex.build(collection, id_columns, "chunk_text")
        # Materialize first: encoding and searching in the same task would need two Python workers.
        embedded = materialize(
            questions.select(
                "question_id", self.encoder(col("question")).alias("embedding")
            )
        )
        dense_results = VectorSearch(tuple(id_columns), self.top_k).search(
            embedded, collection
        )
        fused = reciprocal_rank_fusion(
            union_ranked_lists(
                dense_results,
                KeywordSearch(index, self.top_k).search(questions),
                id_columns,
            ),
            id_columns,
        )
        candidates = look_up(
            fused.join(questions, "question_id"),
            collection.drop("embedding"),
            id_columns,
        )
        return rerank(
            candidates,
            "chunk_text",
            self.scorer or coverage_scorer(index.vocabulary, questions),
            keep,
        )


DEFAULT_RETRIEVER = Retriever()


@dataclass(frozen=True)
class PassageSearch:
    """Passage search using passage and question embeddings precomputed by an external model."""

    passages: DataFrame
    questions: DataFrame
    top_k: int = 5
    lowercase: bool = True

    @cached_property
    def index(self) -> KeywordIndex:
        return KeywordIndex.build(
            self.passages, _PASSAGE_IDS, "passage_text", self.lowercase
        )

    def by_keyword(self, pad: bool = False) -> DataFrame:
        return KeywordSearch(self.index, self.top_k).search(self.questions, pad)

    def by_vector(
        self, cosine: bool = False, filters: tuple[str, ...] = ()
    ) -> DataFrame:
        """Run an exact vector search, skipping questions and passages without a valid embedding."""
        has_valid_embedding = is_valid_vector(col("embedding"))
        search = VectorSearch(_PASSAGE_IDS, self.top_k, cosine, filters)
        return search.search(
            self.questions.filter(has_valid_embedding),
            self.passages.filter(has_valid_embedding),
        )

    def hybrid(self, rank_constant: int = RANK_CONSTANT) -> DataFrame:
        return reciprocal_rank_fusion(
            union_ranked_lists(self.by_vector(), self.by_keyword(), _PASSAGE_IDS),
            _PASSAGE_IDS,
            rank_constant,
        )

    def hybrid_by_text(self, rank_constant: int = RANK_CONSTANT) -> DataFrame:
        """Fuse vector and padded keyword results using zero-based ranks, summing scores for identical texts."""
        ranked = union_ranked_lists(
            self.by_vector(), self.by_keyword(pad=True), _PASSAGE_IDS
        )
        texts = self.passages.filter("passage_text IS NOT NULL").select(
            *_PASSAGE_IDS, "passage_text"
        )
        return reciprocal_rank_fusion(
            look_up(ranked, texts, _PASSAGE_IDS),
            ["passage_text"],
            rank_constant,
            first_rank=0,
        )

    def reranked(self, scorer: PairScorer | None = None, keep: int = 3) -> DataFrame:
        fused = self.hybrid().join(
            self.questions.select("question_id", "question"), "question_id"
        )
        candidates = look_up(
            fused, self.passages.select(*_PASSAGE_IDS, "passage_text"), _PASSAGE_IDS
        )
        scorer = scorer or coverage_scorer(self.index.vocabulary, self.questions)
        return rerank(candidates, "passage_text", scorer, keep)

    def cited_answers(self, keep: int = 3) -> DataFrame:
        """Return one answer document per question, with an empty answer if nothing matched."""
        top_passages = look_up(
            self.hybrid().filter(f"fused_rank <= {keep}"), self.passages, _PASSAGE_IDS
        )
        source_columns = ["passage_id", "book_id", *GOLD_GROUP_KEYS]
        answers = cite_passages(
            top_passages, ["question_id"], "fused_rank", "passage_text", source_columns
        )
        return self.questions.join(answers, "question_id", "left").select(
            "question_id",
            col("question").alias("query"),
            expr("coalesce(answer, '') AS answer"),
            expr("coalesce(citations, array()) AS citations"),
            self.passages.agg(count("*")).scalar().alias("chunks_indexed"),
        )


def look_up(
    results: DataFrame, corpus: DataFrame, id_columns: Sequence[str]
) -> DataFrame:
    """Join the corpus columns onto search results.

    The results are materialized first. If they are small, they are broadcast to avoid shuffling the
    corpus. Otherwise, a salted join spreads frequently matched passages across tasks to reduce skew.
    """
    lookup = Lookup.store(results)
    if lookup.is_small:
        return broadcast(lookup.rows).join(corpus, list(id_columns))
    return salted_join(lookup.rows, corpus, id_columns, spread_by=["question_id"])


def search_books(texts: DataFrame, questions: DataFrame, k: int = 5) -> DataFrame:
    """Search the latest book texts and return the top ``k`` books per question, each with its best chunk."""
    id_columns = ("book_id", "chunk_index")
    chunks = materialize(
        split_into_chunks(
            current_texts(texts.drop(*GOLD_GROUP_KEYS)).drop("written_at")
        )
    )
    results = KeywordSearch(
        KeywordIndex.build(chunks, id_columns, "chunk_text"), k, best_per=["book_id"]
    ).search(questions)
    return look_up(results, chunks, id_columns)
