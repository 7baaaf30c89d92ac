"""Test transducer-based token counts against the `tokenizers` library."""

import random
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from quotelytics.llm import token_counts
from quotelytics.llm.state_scan import CHUNK_SYMBOLS, split_into_chunks, scan
from quotelytics.llm.token_counts import TokenCounter, count_tokens
from quotelytics.llm.token_ids import get_tokenizer_path
from tests.llm.corpora import executed_plan, odd_rows, generate_text, sorted_rows

BYTE_BPE_FILE = "byte_bpe_50k.json"


class ModuloSumTransducer:
    """A transducer that sums all symbols modulo 5, so different start states never converge."""

    def step(self, states, symbols):
        return (states + symbols) % 5, states


@pytest.fixture(scope="module")
def counter():
    return TokenCounter(get_tokenizer_path(BYTE_BPE_FILE))


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(get_tokenizer_path(BYTE_BPE_FILE))


def assert_token_counts_match(
    counter: TokenCounter, tokenizer: Tokenizer, texts: list[str]
) -> None:
    expected = [
        len(enc) for enc in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
    ]
    actual = counter.count([text.encode() for text in texts])
    assert [
        text[:80] for text, a, b in zip(texts, actual, expected, strict=True) if a != b
    ] == []


def test_scan_is_exact_when_states_never_converge():
    symbols = np.random.default_rng(0).integers(5, size=37 * CHUNK_SYMBOLS)
    states, totals = scan(ModuloSumTransducer(), split_into_chunks(symbols, 0))
    expected_states = np.append(0, np.cumsum(symbols) % 5)
    assert states.tolist() == expected_states[::CHUNK_SYMBOLS].tolist()
    assert (
        totals.tolist()
        == (np.cumsum(expected_states) - expected_states)[::CHUNK_SYMBOLS].tolist()
    )


def test_counts_match_for_all_short_character_class_sequences(counter, library):
    texts = [
        "".join(chars)
        for size in range(6)
        for chars in product(" \n'srle1!", repeat=size)
    ]
    assert_token_counts_match(counter, library, texts)


@settings(deadline=None, max_examples=60)
@given(st.lists(st.text(max_size=60), min_size=1, max_size=30))
def test_counts_match_for_arbitrary_unicode(counter, library, texts):
    assert_token_counts_match(counter, library, texts)


def test_counts_match_for_concatenated_vocabulary_entries(counter, library):
    rng = random.Random(0)
    texts = [library.decode(rng.sample(range(50_256), 12)) for _ in range(500)]
    assert_token_counts_match(
        counter, library, texts + [text.replace(" ", "") for text in texts]
    )


def test_counts_match_for_long_runs_rare_whitespace_and_special_tokens(
    counter, library
):
    runs = [unit * size for unit in (*"a- 0é\n", "ab") for size in (127, 128, 5001)]
    whitespace_texts = [
        f"a{char}{char}b {char}" for char in "\x1c\x85\u00a0\u180e\u2028\u3000\ufeff"
    ]
    special_token_texts = [
        "<|endoftext|>",
        "a  <|endoftext|>'s<|endoftext|><|endoftext|> b",
        "<|endoftext|",
    ]
    assert_token_counts_match(
        counter, library, runs + whitespace_texts + special_token_texts
    )


def test_text_splitting_and_state_eviction_preserve_counts(
    counter, library, monkeypatch
):
    monkeypatch.setattr(token_counts, "SCAN_BYTES", 600)
    monkeypatch.setattr(token_counts, "MAX_TRANSITIONS", 100)
    assert_token_counts_match(
        counter,
        library,
        [generate_text(500, 1).replace(". ", ".  's "), generate_text(9, 2)],
    )


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        TokenCounter(get_tokenizer_path("word_bpe_49k.json"))


def test_count_tokens_handles_edge_case_rows_and_empty_table(
    odd, empty, counter, library
):
    counts = count_tokens(odd, counter)
    assert counts.columns == odd.columns and "Exchange" not in executed_plan(counts)
    texts = [(doc_id, text or "") for doc_id, text in odd_rows()]
    expected = [
        (doc_id, len(text.encode()), len(library.encode(text)))
        for doc_id, text in texts
    ]
    assert sorted_rows(counts.select("doc_id", "n_bytes", "n_tokens")) == sorted_rows(
        expected
    )
    assert count_tokens(empty, counter).collect() == []
