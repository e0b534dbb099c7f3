"""Train the relevance model on rater labels and use it for scoring and reranking."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr

from shelfmark.locations import Location
from shelfmark.operators.ordering import top_k
from shelfmark.operators.relevance import (
    compute_majority_labels,
    add_pair_features,
    predict_relevance,
    train_relevance_model,
)
from shelfmark.scratch import materialize

# Selects the questions held out from training for model evaluation.
_HOLDOUT_FILTER = "question_id % 5 = 0"


@dataclass(frozen=True)
class LearnedReranker:
    """A relevance model for the given tables. It is trained on first use and saved under ``models``."""

    passages: DataFrame
    questions: DataFrame
    judgments: DataFrame
    models: Location

    @cached_property
    def model(self) -> PipelineModel:
        """Train, save and reload the model, so scores match what consumers of the saved model get."""
        model_location = self.models / f"model-{len(self.models.names()) + 1}"
        train_relevance_model(self._labelled.filter(f"NOT {_HOLDOUT_FILTER}")).save(
            model_location.uri
        )
        return PipelineModel.load(model_location.uri)

    def score_held_out(self) -> DataFrame:
        """Return the labelled pairs in the holdout set with their ``label`` and predicted ``score``."""
        return predict_relevance(self.model, self._labelled.filter(_HOLDOUT_FILTER))

    def rerank(self, candidates: DataFrame, k: int = 3) -> DataFrame:
        """Rerank fused candidates and return the top ``k`` per question, flagging ``held_out`` questions."""
        features = add_pair_features(
            materialize(candidates.drop("score")), self.questions, self.passages
        )
        reranked = top_k(
            predict_relevance(self.model, features),
            ["question_id"],
            [desc("score"), "fused_rank"],
            k,
        )
        return reranked.withColumn("held_out", expr(_HOLDOUT_FILTER))

    @cached_property
    def _labelled(self) -> DataFrame:
        return materialize(
            add_pair_features(
                compute_majority_labels(self.judgments), self.questions, self.passages
            )
        )
