"""Language-agnostic text quality signals for separating prose from noise."""

import unicodedata

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from quotelytics.llm.arrays import sizes_to_row_indices, row_sums, hash64
from quotelytics.llm.linear import SparseRows
from quotelytics.llm.tasks import map_texts
from quotelytics.llm.words import Characters, Words, ngram_hashes

FEATURE_BITS = 18
SIGNALS = (
    "words",
    "alphanumeric_share",
    "symbol_share",
    "mark_run_share",
    "wordless_token_share",
    "capital_share",
    "short_word_share",
    "sentence_mark_rate",
    "doubled_word_share",
    "repeated_phrase_share",
    "vocabulary_exponent",
)

_SPACE, _SMALL, _CAPITAL, _DIGIT, _SENTENCE_MARK, _PUNCTUATION, _SYMBOL = range(7)
_SENTENCE_MARKS = ".,;:!?。、，！？।،؟"
_COUNTING_BITS = 40
_SIGNAL_STEPS = 10


def compute_signals(text_col: Column) -> Column:
    """Return a struct of ``SIGNALS`` for the full text. All are 0 for null or empty text."""

    def compute_batch(texts: list[bytes]) -> pa.Array:
        signals = _TextProfile(texts).signals()
        return pa.StructArray.from_arrays([signals[name] for name in SIGNALS], SIGNALS)

    return map_texts(
        text_col, compute_batch, ", ".join(f"{name} double" for name in SIGNALS)
    )


def shape_features(texts: list[bytes]) -> SparseRows:
    """Build hashed features from character-class trigrams, recurring words and binned signals."""
    profile = _TextProfile(texts)
    groups = (profile.shapes(), profile.recurring_words(), profile.signal_steps())
    row_indices = np.hstack([rows for rows, _, _ in groups])
    feature_ids = np.hstack(
        [ids * len(groups) + i for i, (_, ids, _) in enumerate(groups)]
    )
    values = np.hstack([value for _, _, value in groups]).astype(np.float32)
    order = np.argsort(row_indices, kind="stable")
    columns = (hash64(feature_ids) >> (64 - FEATURE_BITS)).astype(np.int32)
    return SparseRows(
        np.bincount(row_indices, minlength=len(texts)), columns[order], values[order]
    )


def _classify_character(character: str) -> int:
    category = unicodedata.category(character)
    if character.isspace():
        return _SPACE
    if category[0] in "LM":
        return _CAPITAL if category == "Lu" else _SMALL
    if category[0] == "N":
        return _DIGIT
    if character in _SENTENCE_MARKS:
        return _SENTENCE_MARK
    is_punctuation = category in ("Pd", "Ps", "Pe", "Pi", "Pf") or character in "'\"¿¡"
    return _PUNCTUATION if is_punctuation else _SYMBOL


def _safe_ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)


class _TextProfile:
    """Character and word statistics for a batch of texts.

    Each feature group is returned as (row index, feature id, value) arrays.
    """

    def __init__(self, texts: list[bytes]) -> None:
        characters = Characters([text.decode(errors="replace") for text in texts])
        self._kinds = characters.mapped(_classify_character, np.uint8)
        self._offsets = characters.offsets
        self._words = Words(texts)
        self._vocabulary = self._distinct(self._words.hashes)

    def signals(self) -> dict[str, np.ndarray]:
        classes, words = self._kinds, self._words
        is_visible = classes != _SPACE
        is_mark = classes >= _SENTENCE_MARK
        is_alnum = is_visible & ~is_mark
        n_visible = self._count(is_visible)
        n_alnum = self._count(is_alnum)
        token_starts = np.flatnonzero(is_visible & ~np.roll(is_visible, 1))
        token_offsets = np.searchsorted(token_starts, self._offsets)
        n_nonword_tokens = row_sums(
            ~np.logical_or.reduceat(is_alnum, token_starts), token_offsets
        )

        is_doubled = np.zeros(len(words.hashes), bool)
        is_doubled[1:] = (words.hashes[1:] == words.hashes[:-1]) & (
            np.diff(words.owners) == 0
        )
        starts_trigram = (
            np.arange(len(words.hashes)) + 3 <= words.offsets[1:][words.owners]
        )
        trigram_rows, _, _ = self._distinct(
            ngram_hashes(words.hashes, 3), starts_trigram
        )
        n_trigrams = np.maximum(words.counts - 2, 0)
        n_duplicate_trigrams = n_trigrams - np.bincount(
            trigram_rows, minlength=len(n_trigrams)
        )
        vocab_sizes = np.bincount(self._vocabulary[0], minlength=len(n_trigrams))
        return {
            "words": words.counts.astype(float),
            "alphanumeric_share": _safe_ratio(n_alnum, n_visible),
            "symbol_share": _safe_ratio(self._count(classes == _SYMBOL), n_visible),
            "mark_run_share": _safe_ratio(
                self._count(is_mark & np.roll(is_mark, 1)), n_visible
            ),
            "wordless_token_share": _safe_ratio(
                n_nonword_tokens, np.diff(token_offsets)
            ),
            "capital_share": _safe_ratio(self._count(classes == _CAPITAL), n_alnum),
            "short_word_share": _safe_ratio(
                row_sums(words.lengths <= 3, words.offsets), words.counts
            ),
            "sentence_mark_rate": _safe_ratio(
                self._count(classes == _SENTENCE_MARK), words.counts
            ),
            "doubled_word_share": _safe_ratio(
                row_sums(is_doubled, words.offsets), words.counts
            ),
            "repeated_phrase_share": _safe_ratio(n_duplicate_trigrams, n_trigrams),
            "vocabulary_exponent": np.log1p(vocab_sizes)
            / np.log1p(np.maximum(words.counts, 1)),
        }

    def shapes(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        classes = self._kinds.astype(np.int16)
        sizes = np.diff(self._offsets)
        next_classes = np.roll(classes, -1)
        next_classes[self._offsets[1:] - 1] = _SPACE
        keys = sizes_to_row_indices(sizes) << 9 | (
            np.roll(classes, 1) << 6 | classes << 3 | next_classes
        )
        counts = np.bincount(keys)
        keys = np.flatnonzero(counts)
        return keys >> 9, keys & 511, np.sqrt(counts[keys] / sizes[keys >> 9])

    def recurring_words(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        row_indices, hashes, counts = (
            part[self._vocabulary[2] > 2] for part in self._vocabulary
        )
        return row_indices, hashes, np.sqrt(counts / self._words.counts[row_indices])

    def signal_steps(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        signals = self.signals()
        ratios = np.column_stack([signals[name] for name in SIGNALS if name != "words"])
        bins = (np.sqrt(np.minimum(ratios, 1)) * _SIGNAL_STEPS).astype(np.int64)
        # Also bin by word count, since the same ratio means different things in short and long texts.
        length_bins = np.digitize(signals["words"], (6, 25))[:, None]
        ids = (bins * 3 + length_bins) * len(SIGNALS) + np.arange(ratios.shape[1])
        return np.arange(ids.size) // ratios.shape[1], ids.ravel(), np.ones(ids.size)

    def _count(self, mask: np.ndarray) -> np.ndarray:
        return row_sums(mask, self._offsets)

    def _distinct(self, hashes: np.ndarray, mask=slice(None)) -> tuple[np.ndarray, ...]:
        """Deduplicate per-word ``hashes`` within each text into (row index, hash, count) arrays."""
        truncated_hashes = (hashes[mask] >> (64 - _COUNTING_BITS)).view(np.int64)
        keys = self._words.owners[mask] << _COUNTING_BITS | truncated_hashes
        keys, counts = np.unique(keys, return_counts=True)
        return keys >> _COUNTING_BITS, keys & (1 << _COUNTING_BITS) - 1, counts
