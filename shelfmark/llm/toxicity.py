"""Toxicity scoring with a convolutional text classifier, and flagging with per-language thresholds."""

from __future__ import annotations

from dataclasses import asdict, dataclass

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    floor,
    least,
    lit,
    max_by,
    octet_length,
    sequence,
    struct,
    xxhash64,
)

from shelfmark.llm.batches import Compute, text_bytes, with_computed_columns
from shelfmark.llm.model_files import read_model, write_model
from shelfmark.llm.text_cnn import NetworkShape, TextCNN
from shelfmark.locations import Location
from shelfmark.operators.lookups import Lookup
from shelfmark.scratch import materialize

DEFAULT_THRESHOLD = 0.7

# Thresholds are searched on a grid with step size 1 / _THRESHOLD_STEPS.
_THRESHOLD_STEPS = 100


@dataclass(frozen=True)
class ToxicityModel:
    """Toxicity classifier created by `train_toxicity_model`."""

    shape: NetworkShape
    parameters: Broadcast

    @classmethod
    def load(cls, model_dir: Location) -> ToxicityModel:
        """Load a model written by `save`."""
        config, parameters = read_model(model_dir)
        shape = NetworkShape(widths=tuple(config.pop("widths")), **config)
        return cls(shape, model_dir.spark.sparkContext.broadcast(parameters))

    def save(self, model_dir: Location) -> None:
        """Save the model to a new or empty directory for use by later applications."""
        write_model(model_dir, asdict(self.shape), self.parameters.value)

    def score(self, docs: DataFrame) -> DataFrame:
        """Add a ``score`` from 0 to 1, based only on each row's full ``text``. Null text is scored as empty."""
        shape, parameters = self.shape, self.parameters

        def make_predict_fn() -> Compute:
            network = TextCNN(shape, parameters.value)
            return lambda texts: (network.predict(texts),)

        return with_computed_columns(
            docs, [text_bytes()], "score double", make_predict_fn
        )


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    sample_texts: int = 5_000,
    sample_bytes: int = 8 << 20,
    shape: NetworkShape = NetworkShape(),
    epochs: int = 3,
    seed: int = 0,
) -> ToxicityModel:
    """Train the classifier on the texts labelled 0 or 1 in ``labels`` (``doc_id``, ``toxic``).

    Training uses a stratified random sample of untruncated texts, capped at ``sample_texts`` texts
    and ``sample_bytes`` total bytes per class. Duplicate texts count once. Null labels and ids are
    ignored, and an id with multiple labels gets the highest. If there are no labelled texts,
    the model gives every text the same low score.
    """
    labelled = _build_label_lookup(labels).join(
        docs.select("doc_id", "text"), ["doc_id"], spread_by=["text"]
    )
    texts = labelled.select(
        "toxic",
        xxhash64(lit(seed), text_bytes()).alias("draw"),
        text_bytes().alias("text"),
    )
    sizes = texts.select("toxic", "draw", octet_length("text").alias("size")).filter(
        col("size") <= sample_bytes
    )
    sizes = materialize(sizes.distinct())
    clean, toxic = (
        sizes.filter(col("toxic") == label).orderBy("draw").limit(sample_texts)
        for label in (0, 1)
    )
    candidates = clean.union(toxic).withColumn(
        "so_far", F.sum("size").over(Window.partitionBy("toxic").orderBy("draw"))
    )
    sample_keys = Lookup.store(
        candidates.filter(col("so_far") <= sample_bytes).select("toxic", "draw")
    )
    sample = (
        sample_keys.join(texts, ["toxic", "draw"], spread_by=["draw"])
        .distinct()
        .toArrow()
    )
    sample = sample.sort_by([("draw", "ascending"), ("toxic", "ascending")])
    network = TextCNN.fit(
        sample["text"].to_pylist(),
        np.float32(sample["toxic"].to_numpy()),
        shape,
        epochs,
        seed,
    )
    return ToxicityModel(
        shape, docs.sparkSession.sparkContext.broadcast(network.parameters)
    )


def tune_language_thresholds(
    scored: DataFrame,
    labels: DataFrame,
    default: float = DEFAULT_THRESHOLD,
    min_examples: int = 5,
) -> DataFrame:
    """Return the ``threshold`` that maximizes F1 over all labelled rows for each ``lang``.

    Ties go to the threshold closest to ``default``. Null languages and languages with fewer than
    ``min_examples`` rows in either class are omitted.
    """
    labelled = _build_label_lookup(labels).join(
        scored.select("doc_id", "lang", "score"), ["doc_id"], spread_by=["score"]
    )
    histogram = (
        labelled.filter("lang IS NOT NULL")
        .groupBy("lang", "toxic", floor(col("score") * _THRESHOLD_STEPS).alias("bin"))
        .count()
    )
    threshold_stats = (
        histogram.withColumn(
            "step", explode(sequence(lit(1), lit(_THRESHOLD_STEPS - 1)))
        )
        .groupBy("lang", (col("step") / _THRESHOLD_STEPS).alias("threshold"))
        .agg(
            expr("sum(count * toxic) AS toxic"),
            expr("sum(count * (1 - toxic)) AS clean"),
            expr("sum(if(bin >= step, count, 0)) AS flagged"),
            expr("sum(if(bin >= step, count * toxic, 0)) AS caught"),
        )
        .filter(least("toxic", "clean") >= max(min_examples, 1))
    )
    sort_key = struct(
        expr("2 * caught / (toxic + flagged)"),
        -F.abs(col("threshold") - default),
        "threshold",
    )
    return threshold_stats.groupBy("lang").agg(
        max_by("threshold", sort_key).alias("threshold")
    )


def flag_by_language(
    scored: DataFrame, thresholds: DataFrame, default: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Add ``threshold`` and ``flagged`` columns, falling back to ``default`` if a ``lang`` has no threshold."""
    joined = Lookup.store(thresholds).attach(
        scored, {"lang": col("lang")}, spread_by=col("doc_id")
    )
    threshold = coalesce("threshold", lit(default))
    return joined.withColumns(
        {"threshold": threshold, "flagged": col("score") >= threshold}
    )


def _build_label_lookup(labels: DataFrame) -> Lookup:
    return Lookup.store(
        labels.filter("toxic IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
    )
