"""Text encoders. An encoder is any function from a text column to an ``array<float>`` column."""

import zlib
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import array_distinct, arrow_udf
from pyspark.sql.types import ArrayType, FloatType

from shelfmark.functions.text import tokenize_alphanumeric
from shelfmark.functions.vectors import iter_vector_batches, to_vectors, normalize_rows
from shelfmark.schemas import EMBEDDING_SIZE

Encoder = Callable[[Column], Column]

_VECTOR = ArrayType(FloatType())


def hashing_encoder(text: Column) -> Column:
    """Encode text as a unit vector using signed feature hashing of its distinct tokens.

    Requires no model weights. Texts that share tokens get similar vectors, but synonyms do not.
    """
    return _hash_words(array_distinct(tokenize_alphanumeric(text)))


def make_model_encoder(
    load_model: Callable[[], Callable[[Sequence[str]], np.ndarray]],
) -> Encoder:
    """Wrap a model as an encoder. ``load_model`` runs once per task and returns a batch inference function.

    Null text is encoded as an empty string, and the vectors are normalized to unit length.
    """

    @arrow_udf(_VECTOR)
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = load_model()
        for texts in batches:
            yield to_vectors(
                normalize_rows(
                    np.asarray(model(texts.fill_null("").to_pylist()), np.float32)
                )
            )

    return encode


@arrow_udf(_VECTOR)
def _hash_words(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for batch in batches:
        yield from map(_hashed_vectors, iter_vector_batches(batch))


def _hashed_vectors(texts: pa.Array) -> pa.Array:
    tokens = pc.list_flatten(texts).dictionary_encode()
    hashes = np.array(
        [zlib.crc32(token.encode()) for token in tokens.dictionary.to_pylist()],
        np.int64,
    )
    hashes = hashes[tokens.indices.to_numpy()]
    row_indices = np.repeat(
        np.arange(len(texts)), pc.list_value_length(texts).fill_null(0).to_numpy()
    )
    vectors = np.zeros((len(texts), EMBEDDING_SIZE), np.float32)
    np.add.at(
        vectors,
        (row_indices, hashes % EMBEDDING_SIZE),
        np.where(hashes >> 31, -1, 1).astype(np.float32),
    )
    # Replace zero vectors (no tokens, or signed hashes that cancel out) with a fixed unit vector.
    vectors[~vectors.any(axis=1), 0] = 1
    return to_vectors(normalize_rows(vectors))
