"""Test Huffman coding and check token shard round trips against the `tokenizers` library."""

import heapq
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from quotelytics.llm import token_ids
from quotelytics.llm.huffman import CanonicalCode, code_lengths
from quotelytics.llm.token_ids import TokenEncoder, get_tokenizer_path
from quotelytics.llm.token_shards import (
    Shard,
    ShardFormat,
    pack_shard,
    read_token_shards,
    write_token_shards,
)
from tests.llm.corpora import documents, odd_rows, generate_text, sorted_rows

WORD_BPE = "word_bpe_49k.json"
BYTE_BPE = "byte_bpe_50k.json"
END_ID = 2
FRAGMENTS = [
    *" \t\n\v\f\r\x1c\x85\u00a0\u0301'sΣİA7.!漢\x00",
    "it",
    "'re",
    "<|endoftext|>",
    "</w>",
]


@pytest.fixture(scope="module")
def encoder():
    return TokenEncoder(get_tokenizer_path(WORD_BPE), END_ID)


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(get_tokenizer_path(WORD_BPE))


def reference_token_ids(tokenizer: Tokenizer, text: str | None) -> list[int]:
    return [*tokenizer.encode(text or "", add_special_tokens=False).ids, END_ID]


@given(st.lists(st.integers(1, 1000), min_size=2, max_size=20))
def test_loose_length_limit_matches_unconstrained_huffman_cost(counts):
    heap, cost = sorted(counts), 0
    while len(heap) > 1:
        merged = heapq.heappop(heap) + heapq.heappop(heap)
        cost += merged
        heapq.heappush(heap, merged)
    assert code_lengths(np.array(counts), 20) @ counts == cost


@given(st.lists(st.sampled_from([1, 2, 5, 30, 400, 9000]), min_size=1, max_size=7))
def test_length_limited_code_is_valid_and_optimal(counts):
    lengths = code_lengths(np.array(counts), 3)
    codes = (
        c for c in product((1, 2, 3), repeat=len(counts)) if sum(8 >> n for n in c) <= 8
    )
    assert lengths.max() <= 3 and sum(8 >> int(n) for n in lengths) <= 8
    assert lengths @ counts == min(np.dot(code, counts) for code in codes)


def test_encoded_bits_match_canonical_code():
    bits, checkpoints = CanonicalCode(np.array([2, 1, 0, 3, 3], np.uint8)).encode(
        [0, 1, 3, 4], 2
    )
    assert f"{int.from_bytes(bits, 'big'):032b}" == "100110111".ljust(32, "0")
    assert checkpoints.tolist() == [0, 3]


def test_shard_supports_random_access_and_detects_corruption():
    ids = np.minimum(np.random.default_rng(0).zipf(1.3, 40_000), 70_000)
    code = CanonicalCode(code_lengths(np.bincount(ids), 14))
    content = pack_shard(
        pa.array([1, None]), np.array([39_999, 1]), ids, code, block=16
    )
    for start, stop in ((0, None), (5, 6), (16_380, 16_400), (39_990, 50_000), (7, 7)):
        assert Shard(content).ids(start, stop).tolist() == ids[start:stop].tolist()
    for corrupted in (content[:-1], content[:900] + b"?" + content[901:], b""):
        with pytest.raises(ValueError, match="damaged"):
            Shard(corrupted)


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join), min_size=1)
)
def test_per_word_encoding_matches_reference_tokenizer(encoder, library, texts):
    packed = encoder.encode([text.encode() for text in texts]).to_pylist()
    assert [np.frombuffer(ids, "<u2").tolist() for ids in packed] == [
        reference_token_ids(library, text) for text in texts
    ]


def test_encoding_matches_reference_across_code_points_with_small_cache(
    encoder, library, monkeypatch
):
    monkeypatch.setattr(token_ids, "MAX_CACHE_BYTES", 2000)
    for start in range(0x20, 0x500, 0x40):
        characters = map(chr, range(start, start + 0x40))
        text = " ".join(
            f"{char} Ab{char} {char}cd{char}{char} it{char}'." for char in characters
        )
        (packed,) = encoder.encode([text.encode()]).to_pylist()
        assert np.frombuffer(packed, "<u2").tolist() == reference_token_ids(
            library, text
        )


def test_whitespace_preserving_tokenizer_encodes_whole_texts():
    text = "two  words\n here"
    path = get_tokenizer_path(BYTE_BPE)
    (packed,) = TokenEncoder(path, END_ID).encode([text.encode()]).to_pylist()
    assert np.frombuffer(packed, "<u2").tolist() == reference_token_ids(
        Tokenizer.from_file(path), text
    )


def read_shard_token_ids(spark, shard_dir) -> list[tuple]:
    rows = sorted(
        read_token_shards(spark, str(shard_dir)).collect(), key=lambda row: row.start
    )
    assert [row.start for row in rows] == np.cumsum([0, *(r.n_tokens for r in rows)])[
        :-1
    ].tolist()
    return [(row.doc_id, np.frombuffer(row.ids, "<u4").tolist()) for row in rows]


def test_documents_round_trip_in_order_across_multiple_shards(
    spark, tmp_path, encoder, library
):
    rows = [((n * 37) % 300 - 20, generate_text(n % 50, n)) for n in range(300)]
    shard_dir = tmp_path / "a folder 100%"
    write_token_shards(
        documents(spark, rows), str(shard_dir), encoder, ShardFormat(12, 8, 2000)
    )
    expected = [
        (doc_id, reference_token_ids(library, text)) for doc_id, text in sorted(rows)
    ]
    assert read_shard_token_ids(spark, shard_dir) == expected
    files = sorted(shard_dir.glob("*.bin"))
    stream = [token for file in files for token in Shard(file.read_bytes()).ids()]
    assert len(files) > 5 and stream == [token for _, ids in expected for token in ids]
    with pytest.raises(FileExistsError):
        write_token_shards(documents(spark, rows), str(shard_dir), encoder)


def test_edge_case_rows_are_all_written_with_null_ids_last(
    spark, tmp_path, odd, encoder, library
):
    write_token_shards(odd, str(tmp_path), encoder)
    actual = read_shard_token_ids(spark, tmp_path)
    assert [doc_id for doc_id, _ in actual] == [
        1,
        2,
        3,
        4,
        4,
        5,
        5,
        6,
        7,
        8,
        None,
        None,
    ]
    expected = (
        (doc_id, reference_token_ids(library, text)) for doc_id, text in odd_rows()
    )
    assert sorted_rows(actual) == sorted_rows(expected)


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_empty_table_and_empty_documents_round_trip(spark, tmp_path, encoder, rows):
    write_token_shards(documents(spark, rows), str(tmp_path), encoder)
    assert read_shard_token_ids(spark, tmp_path) == [
        (doc_id, [END_ID]) for doc_id, _ in rows
    ]
