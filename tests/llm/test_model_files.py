"""Tests for saving and loading trained models. A nonsense word stands in for toxic language."""

from random import Random

import numpy as np
import pytest

from shelfmark.errors import MissingInputError
from shelfmark.llm.language_model import LanguageModel, ModelShape, train_language_model
from shelfmark.llm.model_files import read_model, write_model
from shelfmark.llm.toxicity import ToxicityModel, train_toxicity_model
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, generate_text
from tests.support import assert_same_rows, make_df


@pytest.fixture
def docs(spark):
    rng = Random(1)
    return make_documents_df(
        spark,
        enumerate(
            [generate_text(rng, 30) + " zorg" * (n % 2) for n in range(40)]
            + EDGE_CASE_TEXTS
        ),
    )


def test_language_model_round_trip_preserves_scores(docs, folder):
    model = train_language_model(
        docs, ModelShape(width=4, row_bits=8, head_tokens=20), steps=1
    )
    model.save(folder)
    loaded = LanguageModel.load(folder)
    assert loaded.shape == model.shape and not loaded.tail.isEmpty()
    assert_same_rows(loaded.score(docs), model.score(docs))


def test_toxicity_model_round_trip_preserves_scores(spark, docs, folder):
    labels_df = make_df(
        spark,
        ({"doc_id": n, "toxic": n % 2} for n in range(40)),
        "doc_id bigint, toxic int",
    )
    model = train_toxicity_model(docs, labels_df)
    model.save(folder)
    loaded = ToxicityModel.load(folder)
    assert loaded.shape == model.shape
    assert_same_rows(loaded.score(docs), model.score(docs))


def test_partially_written_model_cannot_be_read_or_overwritten(folder):
    (folder / "arrays").make_folder()
    with pytest.raises(MissingInputError):
        read_model(folder)
    with pytest.raises(FileExistsError):
        write_model(folder, {}, {"weights": np.zeros(1)})
