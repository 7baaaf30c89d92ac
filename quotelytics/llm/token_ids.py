"""Encode full texts as token ids using a tokenizer file from the ``tokenizers`` library."""

import os
import string
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from quotelytics.llm.tasks import to_list_array, map_batches, share, iter_text_slices

MAX_CACHE_BYTES = 48 << 20
_SLICE_BYTES = 8 << 20

# Precomposed Latin and Cyrillic letters that have a single lowercase form.
_LETTERS = "A-Za-zÀ-ÖØ-öø-įı-žЀ-џ"
_PLAIN_WORD = f"^[{_LETTERS}]+[[:punct:]]*$"
_PROBE_TEXT = " It's  A\tb\nÉté,\vNOW!!\f1984.\rЖук... ß'? e\u0301 (x) "


def get_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(folder, name)


def byte_alphabet() -> dict[int, str]:
    """Map each byte to its byte-level vocabulary character. Unprintable bytes start at U+0100."""
    characters = sorted(ByteLevel.alphabet())
    printable = [ord(character) for character in characters if ord(character) < 256]
    return dict(zip(printable + sorted(set(range(256)) - set(printable)), characters))


class TokenEncoder:
    """Encodes each text as little-endian token ids of width ``id_bytes``, ending with ``end_id``.

    No special tokens are added, and truncation and padding are disabled.

    A lowercasing tokenizer with an end-of-word suffix never merges across whitespace, or between
    letters and trailing punctuation. These pieces are encoded once and cached, and plain words go
    directly to the tokenizer's model, skipping the much more expensive normalizer and
    pre-tokenizer. If a probe shows that the tokenizer behaves differently, the encoder falls back
    to encoding full texts.
    """

    def __init__(self, path: str, end_id: int) -> None:
        self._tokenizer = Tokenizer.from_file(path)
        self._end_id = end_id
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.id_count = max(end_id, *self._tokenizer.get_vocab().values()) + 1
        self.id_bytes = 2 if self.id_count <= 1 << 16 else 4
        self._known = pa.schema(
            {"piece": pa.large_string(), "ids": pa.binary()}
        ).empty_table()
        self._splits_words = bool(
            getattr(self._tokenizer.model, "end_of_word_suffix", None)
        ) and self._by_words([_PROBE_TEXT])[0].as_py() == self._whole(_PROBE_TEXT)

    def encode(self, texts: list[bytes]) -> pa.Array:
        """Return the packed token ids of each UTF-8 text."""
        decoded = [text.decode(errors="replace") for text in texts]
        if self._splits_words:
            packed = self._by_words(decoded)
        else:
            packed = pa.array(map(self._whole, decoded), pa.binary())
        return pc.binary_join_element_wise(packed, self._packed([self._end_id]), b"")

    def _by_words(self, texts: list[str]) -> pa.Array:
        word_lists = pc.ascii_split_whitespace(pa.array(texts, pa.large_string()))
        occurrences = pc.list_flatten(word_lists).dictionary_encode()
        words = occurrences.dictionary
        is_plain = pc.match_substring_regex(words, _PLAIN_WORD)
        letters = pc.utf8_lower(pc.ascii_rtrim(words, string.punctuation))
        punctuation = pc.replace_substring_regex(words, f"^[{_LETTERS}]+", "")
        word_parts = [
            pc.if_else(is_plain, letters, words),
            pc.if_else(is_plain, punctuation, ""),
        ]
        pieces = pa.concat_arrays(word_parts).dictionary_encode()
        ids = self._remembered(pieces.dictionary).take(pieces.indices)
        ids = pc.binary_join_element_wise(ids[: len(words)], ids[len(words) :], b"")
        sizes = word_lists.value_lengths().to_numpy()
        return pc.binary_join(to_list_array(ids.take(occurrences.indices), sizes), b"")

    def _remembered(self, pieces: pa.Array) -> pa.Array:
        """Look up the token ids of distinct ``pieces``, encoding any cache misses.

        When the cache is full, all entries other than ``pieces`` are evicted.
        """
        indices = pc.index_in(self._known["piece"], pieces).fill_null(-1).to_numpy()
        rows = np.full(len(pieces), -1)
        rows[indices[indices >= 0]] = np.flatnonzero(indices >= 0)
        misses = pieces.filter(rows < 0)
        rows[rows < 0] = len(self._known) + np.arange(len(misses))
        cache = pa.concat_tables(
            [self._known, pa.table({"piece": misses, "ids": self._encoded(misses)})]
        )
        self._known = cache.take(rows) if cache.nbytes > MAX_CACHE_BYTES else cache
        return cache["ids"].take(rows).combine_chunks()

    def _encoded(self, pieces: pa.Array) -> pa.Array:
        tokenize = self._tokenizer.model.tokenize
        byte_to_char = byte_alphabet()

        def encode_plain_word(word: str) -> bytes:
            byte_level_word = word.encode().decode("latin-1").translate(byte_to_char)
            return self._packed([token.id for token in tokenize(byte_level_word)])

        is_plain = pc.match_substring_regex(pieces, _PLAIN_WORD)
        pairs = zip(
            *(column.to_numpy(zero_copy_only=False) for column in (pieces, is_plain))
        )
        ids = [
            encode_plain_word(piece) if plain else self._whole(piece)
            for piece, plain in pairs
        ]
        return pa.array(ids, pa.binary())

    def _whole(self, text: str) -> bytes:
        return self._packed(self._tokenizer.encode(text, add_special_tokens=False).ids)

    def _packed(self, ids: list[int]) -> bytes:
        return array("H" if self.id_bytes == 2 else "I", ids).tobytes()


def encode_documents(documents: DataFrame, encoder: TokenEncoder) -> DataFrame:
    """Return ``doc_id`` and the packed ``ids`` of each row's ``text``, treating null as empty."""
    broadcast = share(documents.sparkSession, encoder)

    def encode_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for rows, texts in iter_text_slices(batch["text"], _SLICE_BYTES):
            yield pa.record_batch(
                [batch["doc_id"][rows], broadcast.value.encode(texts)], columns
            )

    columns = ["doc_id", "ids"]
    texts_df = documents.select(
        F.col("doc_id").cast("long"), F.col("text").cast("string")
    )
    return map_batches(texts_df, encode_batch, "doc_id long, ids binary")


def unpack_ids(ids: pa.Array, id_bytes: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened token ids and the token count of each document."""
    ids = ids.cast(pa.large_binary())
    _, offsets, data = ids.buffers()
    offsets = np.frombuffer(offsets, np.int64)[ids.offset : ids.offset + len(ids) + 1]
    values = np.frombuffer(data[offsets[0] : offsets[-1]], f"<u{id_bytes}")
    return values, np.diff(offsets) // id_bytes
