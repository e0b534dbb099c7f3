"""Encode texts as token ids using a tokenizer file from the ``tokenizers`` library."""

from __future__ import annotations

import json
import re
from collections.abc import Callable
from itertools import chain
from pathlib import Path

import numpy as np
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from shelfmark.llm.arrays import lengths_to_offsets, concat_ranges
from shelfmark.llm.batches import binary_array

# Binary columns store token ids as little-endian unsigned 32-bit integers.
ID_TYPE = np.dtype("<u4")

_WORD_CACHE_SIZE = 300_000
_MAX_CACHED_WORD_BYTES = 64
_WORDS_PER_CALL = 256


def broadcast_encoder(
    spark: SparkSession, tokenizer_path: str, end_id: int
) -> Callable[[], Encoder]:
    """Broadcast a local tokenizer file and return an encoder getter for tasks. Executors do not need the file."""
    broadcast = spark.sparkContext.broadcast(
        {"definition": Path(tokenizer_path).read_text(encoding="utf-8")}
    )

    def get_encoder() -> Encoder:
        # Workers reuse broadcast values across tasks, so storing the encoder here preserves its word cache.
        if "encoder" not in broadcast.value:
            broadcast.value["encoder"] = Encoder(broadcast.value["definition"], end_id)
        return broadcast.value["encoder"]

    return get_encoder


class Encoder:
    """Produces the ids of ``Tokenizer.encode(text, add_special_tokens=False)``, followed by ``end_id``.

    A byte-level BPE never merges across words, so each distinct word is encoded once and cached,
    which is several times faster. Other tokenizers fall back to encoding whole texts.
    """

    def __init__(self, definition: str, end_id: int):
        self._tokenizer = Tokenizer.from_str(definition)
        self._end_id = end_id
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        vocabulary = self._tokenizer.get_vocab()
        self.largest_id = max(end_id, *vocabulary.values())
        self._by_word = _splits_at_words(json.loads(definition))
        # A byte-level vocabulary represents each byte as one character.
        self._token_bytes = np.zeros(self.largest_id + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = [
            len(token) for token in vocabulary
        ]
        self._known: dict[bytes, bytes] = {}

    def encode(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and their offsets. Invalid UTF-8 is decoded as U+FFFD."""
        ids, offsets = (
            self._encode_by_word(texts) if self._by_word else self._encode_whole(texts)
        )
        return np.insert(ids, offsets[1:], self._end_id), offsets + np.arange(
            len(offsets)
        )

    def _encode_whole(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        decoded = (text.decode(errors="replace") for text in texts)
        encoded = [
            self._tokenizer.encode(text, add_special_tokens=False).ids
            for text in decoded
        ]
        return np.fromiter(chain.from_iterable(encoded), ID_TYPE), lengths_to_offsets(
            [len(ids) for ids in encoded]
        )

    def _encode_by_word(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        data = np.frombuffer(b"".join(texts), np.uint8)
        text_offsets = lengths_to_offsets([len(text) for text in texts])
        is_boundary = _word_starts(data)
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = binary_array(data, word_offsets).dictionary_encode()
        encoded = self._look_up(
            words.dictionary.to_numpy(zero_copy_only=False).tolist()
        )

        lengths = (
            np.fromiter(map(len, encoded), np.int64, len(encoded)) // ID_TYPE.itemsize
        )
        word_indices = words.indices.to_numpy()
        starts = lengths_to_offsets(lengths).take(word_indices)
        lengths = lengths.take(word_indices)
        ids = np.frombuffer(b"".join(encoded), ID_TYPE).take(
            concat_ranges(starts, lengths)
        )
        return (
            ids,
            lengths_to_offsets(lengths)[np.searchsorted(word_offsets, text_offsets)],
        )

    def _look_up(self, words: list[bytes]) -> list[bytes]:
        encoded = list(map(self._known.get, words))
        cache_misses = [i for i, ids in enumerate(encoded) if ids is None]
        has_capacity = len(self._known) < _WORD_CACHE_SIZE
        for i, ids in zip(
            cache_misses,
            self._encode_words([words[i] for i in cache_misses]),
            strict=True,
        ):
            encoded[i] = ids
            # Frequent words appear early, so a full cache stops accepting entries instead of evicting.
            if has_capacity and len(words[i]) <= _MAX_CACHED_WORD_BYTES:
                self._known[words[i]] = ids
        return encoded

    def _encode_words(self, words: list[bytes]) -> list[bytes]:
        """Encode words in batches, then split the ids back into words using each token's byte length."""
        decoded = [word.decode(errors="replace") for word in words]
        ids: list[int] = []
        for start in range(0, len(decoded), _WORDS_PER_CALL):
            batch = [decoded[start : start + _WORDS_PER_CALL]]
            ids += self._tokenizer.encode_batch_fast(
                batch, is_pretokenized=True, add_special_tokens=False
            )[0].ids
        flat_ids = np.array(ids, ID_TYPE)
        offsets = np.searchsorted(
            lengths_to_offsets(self._token_bytes[flat_ids]),
            lengths_to_offsets([len(word.encode()) for word in decoded]),
        )
        return binary_array(flat_ids, offsets).to_numpy(zero_copy_only=False).tolist()


def _splits_at_words(definition: dict) -> bool:
    """Return whether the tokenizer is a plain byte-level BPE whose tokens never cross a `_word_starts` boundary."""
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    model = definition["model"]
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not definition.get("normalizer")
        and model.get("type") == "BPE"
        and not any(
            map(
                model.get,
                (
                    "dropout",
                    "unk_token",
                    "continuing_subword_prefix",
                    "end_of_word_suffix",
                ),
            )
        )
        and sum(len(token) == 1 for token in model["vocab"]) == 256
        and all(
            not (
                token["lstrip"]
                or token["rstrip"]
                or re.search("[^!-~]|[,.]", token["content"])
            )
            for token in definition.get("added_tokens", [])
        )
    )


def _word_starts(data: np.ndarray) -> np.ndarray:
    """Return a mask of guaranteed word starts, with one entry per byte plus one for the end of the data.

    A word starts at a space or line feed not preceded by whitespace, and at a comma or period after a letter (a-z).
    """
    spaces = np.flatnonzero((data[3:] == ord(" ")) | (data[3:] == ord("\n"))) + 3
    # In UTF-8, non-ASCII whitespace has lead byte C2 (two-byte sequences) or E1 to E3 (three-byte sequences).
    after_non_space = (
        (data[spaces - 1] > ord(" "))
        & (data[spaces - 2] != 0xC2)
        & (data[spaces - 3] - np.uint8(0xE1) > 2)
    )
    is_start = np.zeros(len(data) + 1, bool)
    is_start[1:-1] = ((data[1:] == ord(",")) | (data[1:] == ord("."))) & (
        data[:-1] - np.uint8(ord("a")) < 26
    )
    is_start[spaces[after_non_space]] = True
    return is_start
