"""Compute exact token counts with a tokenizer compiled to transducers, without emitting tokens."""

import json
import re
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers.pre_tokenizers import ByteLevel

from quotelytics.llm.arrays import sizes_to_offsets, row_sums, batch_slices
from quotelytics.llm.state_scan import CHUNK_SYMBOLS, split_into_chunks, outputs, scan
from quotelytics.llm.tasks import map_texts, share
from quotelytics.llm.token_ids import byte_alphabet
from quotelytics.llm.transducers import (
    CUT_BEFORE,
    CUT_HERE,
    IDLE,
    LAST_OF_PIECE,
    CHAR_CLASS_OVERRIDES,
    CharClass,
    MergeTransducer,
    PieceSplitter,
)
from quotelytics.llm.words import Characters

MAX_TRANSITIONS = 1_500_000
SCAN_BYTES = 2 << 20

# A space after a visible character always starts a piece, so long texts can safely be split there.
_PIECE_START = re.compile(r"(?<=[!-~]) ")


class TokenCounter:
    """Token counter that matches the ``tokenizers`` library for a byte-level BPE tokenizer file.

    No special tokens are added; any that appear literally in a text count as one token each.
    Tokenizers that need more than the standard pre-tokenizer regex and BPE merges are rejected.
    """

    def __init__(self, path: str) -> None:
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        if not _is_plain_byte_level(config):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        pairs = (
            m.split(" ") if isinstance(m, str) else m for m in config["model"]["merges"]
        )
        to_byte = {character: byte for byte, character in byte_alphabet().items()}.get
        merges = [
            (bytes(map(to_byte, left)), bytes(map(to_byte, right)))
            for left, right in pairs
        ]
        added_tokens = sorted(
            (token["content"] for token in config["added_tokens"]), key=len
        )
        self._added = re.compile(
            "|".join(map(re.escape, reversed(added_tokens))) or "(?!)"
        )
        self._splitter = PieceSplitter()
        self._merger = MergeTransducer(merges)

    def count(self, texts: list[bytes]) -> np.ndarray:
        """Return the number of tokens in each UTF-8 text."""
        split_texts = [
            self._added.split(text.decode(errors="replace")) for text in texts
        ]
        per_text = [
            [seg for part in text for seg in _iter_segments(part)]
            for text in split_texts
        ]
        segments = [seg for text in per_text for seg in text]
        counts = np.zeros(len(segments), np.int64)
        for span in batch_slices(
            [len(seg) + CHUNK_SYMBOLS for seg in segments], SCAN_BYTES
        ):
            if len(self._merger) > MAX_TRANSITIONS:
                self._merger.forget()
            counts[span] = self._scan(segments[span])
        n_added_tokens = np.array([len(text) - 1 for text in split_texts], np.int64)
        return (
            row_sums(counts, sizes_to_offsets([len(text) for text in per_text]))
            + n_added_tokens
        )

    def _scan(self, segments: list[str]) -> np.ndarray:
        symbols, sizes = self._symbols(segments)
        # Each segment is padded to whole chunks, so its count is a difference of two prefix sums.
        padding = -sizes % CHUNK_SYMBOLS
        padded = np.insert(symbols, np.repeat(np.cumsum(sizes), padding), IDLE)
        _, prefix_sums = scan(self._merger, split_into_chunks(padded, IDLE))
        return np.diff(prefix_sums[sizes_to_offsets(sizes + padding) // CHUNK_SYMBOLS])

    def _symbols(self, segments: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the merge transducer's input symbols and the symbol count of each segment."""
        characters = Characters(segments)
        classes = characters.mapped(_classify_character, np.uint8)
        classes[characters.offsets[1:] - 1] = CharClass.END
        flags = outputs(self._splitter, split_into_chunks(classes, CharClass.END))[
            : len(classes)
        ]
        starts_piece = (flags & CUT_HERE | np.roll(flags, -1) & CUT_BEFORE) > 0

        encoded = [segment.encode() + b"\n" for segment in segments]
        data = np.frombuffer(b"".join(encoded), np.uint8)
        sizes = np.array([*map(len, encoded)])
        start_mask = np.zeros(len(data), np.uint16)
        start_mask[data & 0xC0 != 0x80] = starts_piece
        symbols = np.roll(start_mask, -1) * LAST_OF_PIECE + data
        symbols[np.cumsum(sizes) - 1] = IDLE
        return symbols, sizes


def count_tokens(
    documents: DataFrame, counter: TokenCounter, text: str = "text"
) -> DataFrame:
    """Add the UTF-8 size (``n_bytes``) and token count (``n_tokens``) of each row's full ``text``.

    Both are 0 for null or empty text. Duplicate rows are preserved, existing columns with these
    names are overwritten, and no shuffle is required.
    """
    broadcast = share(documents.sparkSession, counter)
    n_tokens = map_texts(
        F.col(text), lambda texts: pa.array(broadcast.value.count(texts)), "long"
    )
    n_bytes = F.coalesce(F.octet_length(text), F.lit(0)).cast("long")
    return documents.withColumns({"n_bytes": n_bytes, "n_tokens": n_tokens})


def _iter_segments(text: str) -> Iterator[str]:
    start = 0
    while boundary := _PIECE_START.search(text, start + SCAN_BYTES // 2):
        yield text[start : boundary.start()]
        start = boundary.start()
    yield text[start:]


def _classify_character(character: str) -> CharClass:
    """Classify a character using the Unicode tables of ``tokenizers`` rather than Python's."""
    if character in CHAR_CLASS_OVERRIDES:
        return CHAR_CLASS_OVERRIDES[character]
    pre_tokenize = ByteLevel(add_prefix_space=False).pre_tokenize_str
    for probe, char_class in (
        ("a", CharClass.LETTER),
        ("1", CharClass.DIGIT),
        ("!", CharClass.OTHER),
    ):
        if len(pre_tokenize(probe + character)) == 1:
            return char_class
    return CharClass.BLANK


def _is_plain_byte_level(config: dict) -> bool:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    unsupported_flags = ("single_word", "lstrip", "rstrip")
    return (
        (model["type"], pre_tokenizer.get("type")) == ("BPE", "ByteLevel")
        and config["normalizer"] is None
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(model.get(option) for option in unsupported_options)
        and not any(
            token[flag]
            for token in config["added_tokens"]
            for flag in unsupported_flags
        )
        and set(ByteLevel.alphabet()) <= model["vocab"].keys()
    )
