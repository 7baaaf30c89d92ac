"""Test word hashing and the array helpers."""

import re

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from quotelytics.llm.arrays import (
    sizes_to_offsets,
    concat_ranges,
    row_sums,
    batch_slices,
)
from quotelytics.llm.words import Words, ngram_hashes


def hashes(text: str) -> list[int]:
    return Words([text.encode()]).hashes.tolist()


@given(st.lists(st.text("abÉé1 .\n", max_size=12), min_size=1, max_size=5))
def test_words_and_hashes_map_one_to_one(texts):
    actual = Words([text.encode() for text in texts])
    expected = [re.findall(r"\w+", text.lower()) for text in texts]
    assert actual.counts.tolist() == [len(words) for words in expected]
    all_words = [word for words in expected for word in words]
    assert (
        len(set(zip(all_words, actual.hashes)))
        == len(set(all_words))
        == len(set(actual.hashes))
    )


def test_normalizes_case_width_combining_accents_and_punctuation():
    assert hashes("“ＣＡＦＥ\u0301”—ﬁne!") == hashes("café fine")


def test_cjk_text_is_tokenized_per_character():
    assert hashes("ab漢字cd") == hashes("ab 漢 字 cd")


def test_stem_hash_matches_hash_of_word_prefix():
    assert Words([b"walking on"]).stems(4).tolist() == hashes("walk on")


def test_invalid_utf8_bytes_separate_words():
    assert Words([b"one\xfftwo"]).hashes.tolist() == hashes("one two")


def test_ngram_hashes_depend_on_word_order():
    bigrams = ngram_hashes(Words([b"a b a b"]).hashes, 2)
    assert bigrams[0] == bigrams[2] != bigrams[1]


def test_array_helpers_handle_ragged_rows():
    sizes = np.array([0, 2, 0, 3, 0])
    assert concat_ranges(np.array([9, 4, 9, 1, 9]), sizes).tolist() == [4, 5, 1, 2, 3]
    assert row_sums(np.arange(5), sizes_to_offsets(sizes)).tolist() == [0, 1, 0, 9, 0]
    assert list(batch_slices([2, 2, 9, 1], 4)) == [
        slice(0, 2),
        slice(2, 3),
        slice(3, 4),
    ]
