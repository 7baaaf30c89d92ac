"""Vectorized character mapping and word hashing for batches of texts."""

import unicodedata
from collections.abc import Callable

import numpy as np

from quotelytics.llm.arrays import sizes_to_offsets, sizes_to_row_indices, hash64

_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_SEPARATOR, _IN_WORD, _IDEOGRAPH = range(3)


class Characters:
    """The concatenated code points of a batch of texts, with a newline appended to each text."""

    def __init__(self, texts: list[str]) -> None:
        self.codes = np.frombuffer("\n".join([*texts, ""]).encode("utf-32-le"), "<u4")
        self.offsets = sizes_to_offsets([len(text) + 1 for text in texts])
        self._present = np.flatnonzero(np.bincount(self.codes))

    def mapped(self, func: Callable[[str], int], dtype: type) -> np.ndarray:
        """Map ``func`` over all characters, calling it only once per distinct character."""
        lookup_table = np.zeros(self._present.max(initial=0) + 1, dtype)
        lookup_table[self._present] = [func(chr(code)) for code in self._present]
        return lookup_table.take(self.codes)


def _classify_character(character: str) -> int:
    category = unicodedata.category(character)
    if category[0] not in "LMN":
        return _SEPARATOR
    is_ideograph = category == "Lo" and unicodedata.east_asian_width(character) == "W"
    return _IDEOGRAPH if is_ideograph else _IN_WORD


def _powers(base: int, count: int) -> np.ndarray:
    """Compute the first ``count`` powers of ``base`` modulo 2**64 using an outer product."""
    low = np.array([pow(base, exponent, 1 << 64) for exponent in range(64)], np.uint64)
    high = np.full(count // 64 + 1, pow(base, 64, 1 << 64), np.uint64)
    high[0] = 1
    return np.outer(np.cumprod(high), low).ravel()[:count]


class Words:
    """64-bit hashes of the words (case-folded alphanumeric runs) in a batch of texts.

    In ideographic scripts, which are written without spaces, each character counts as a word.
    """

    def __init__(self, texts: list[bytes]) -> None:
        characters = Characters([_normalize_text(text) for text in texts])
        char_classes = characters.mapped(_classify_character, np.uint8)
        is_word_char = char_classes != _SEPARATOR
        continues_word = np.zeros(len(char_classes) + 1, bool)
        continues_word[1:-1] = (char_classes[1:] == _IN_WORD) & (
            char_classes[:-1] == _IN_WORD
        )
        self._starts = np.flatnonzero(is_word_char & ~continues_word[:-1])
        self._sums = np.zeros(len(char_classes) + 1, np.uint64)
        np.cumsum(
            _powers(_BASE, len(char_classes)) * characters.codes, out=self._sums[1:]
        )
        self._shifts = _powers(_BASE_INVERSE, len(char_classes)).take(self._starts)

        self.lengths = (
            np.flatnonzero(is_word_char & ~continues_word[1:]) + 1 - self._starts
        )
        self.offsets = np.searchsorted(self._starts, characters.offsets)
        self.counts = np.diff(self.offsets)
        self.owners = sizes_to_row_indices(self.counts)
        self.hashes = self._hash(self.lengths)

    def stems(self, length: int) -> np.ndarray:
        """Return the hash of each word's first ``length`` characters."""
        return self._hash(np.minimum(self.lengths, length))

    def _hash(self, lengths: np.ndarray) -> np.ndarray:
        sums = self._sums.take(self._starts + lengths) - self._sums.take(self._starts)
        return hash64(sums * self._shifts)


def _normalize_text(text: bytes) -> str:
    """Apply NFKC and case folding to unify case, ligatures, wide forms and combining accents."""
    return unicodedata.normalize("NFKC", text.decode(errors="replace")).casefold()


def ngram_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash the n-gram of ``size`` values starting at each position, zero-padding at the end."""
    ngrams = hashes.astype(np.uint64)
    for offset in range(1, size):
        ngrams *= np.uint64(_BASE)
        ngrams[:-offset] += hashes[offset:]
    return hash64(ngrams)
