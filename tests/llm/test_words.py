"""Tests comparing vectorized splitting, hashing and tokenization with per-text reference implementations."""

from itertools import pairwise
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfmark.llm.token_ids import Encoder
from shelfmark.llm.words import SPLIT_ON_PUNCTUATION, SPLIT_ON_WHITESPACE, Words
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    encode_token_ids,
    tokenizer_path,
    tokenize_words,
)

TEXT_FRAGMENTS = [
    *"aAbZÉé1'.,-\x00\x1c\x7f \t\n\r\x0b\x85\xa0   　日𝒳",
    "  ",
    "'s",
    "abcdefgh",
    "<|endoftext|>",
]
TEXTS = st.lists(
    st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=40).map("".join), max_size=6
)


@settings(max_examples=300, deadline=None, database=None)
@given(
    TEXTS,
    st.sampled_from(
        [
            (SPLIT_ON_WHITESPACE, r"[^\x20\x09-\x0D]+"),
            (SPLIT_ON_PUNCTUATION, r"[a-z0-9\x80-\U0010FFFF]+"),
        ]
    ),
)
def test_hashes_are_equal_iff_words_are_equal(texts, split_case):
    split_mode, pattern = split_case
    actual = Words.split([text.encode() for text in texts], split_mode)
    expected = [tokenize_words(text, pattern) for text in texts]
    assert actual.counts.tolist() == [len(words) for words in expected]
    all_words = [word for words in expected for word in words]
    assert (
        len(set(zip(all_words, actual.hashes, strict=True)))
        == len(set(all_words))
        == len(set(actual.hashes))
    )


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_token_ids_match_full_text_tokenization(name):
    encoder = Encoder(Path(tokenizer_path(name)).read_text(), end_id=0)

    def assert_matches_tokenizer(texts):
        ids, offsets = encoder.encode([text.encode() for text in texts])
        assert [ids[start:end].tolist() for start, end in pairwise(offsets)] == [
            encode_token_ids(text, name) for text in texts
        ]

    assert_matches_tokenizer(EDGE_CASE_TEXTS[1:])
    settings(max_examples=500, deadline=None, database=None)(
        given(TEXTS)(assert_matches_tokenizer)
    )()


def test_invalid_utf8_is_encoded_as_replacement_characters():
    ids, _ = Encoder(Path(tokenizer_path()).read_text(), end_id=0).encode(
        [b"made up \xff\xfe and cut \xc3 here"]
    )
    assert ids.tolist() == encode_token_ids("made up �� and cut � here")
