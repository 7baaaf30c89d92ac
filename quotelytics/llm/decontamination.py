"""Detect exact and fuzzy matches of benchmark items in documents.

Every document window with the same length as an item is a potential match. Windows are hashed to
LSH keys (see ``cgk``), items that share a key become candidates, and candidates are verified by
exact edit distance. Distances are measured in words, ignoring case, whitespace and punctuation.

A bigram prefilter skips most windows before embedding: an edit breaks at most two bigrams, so a
window that shares too few with the items of its length cannot match. It has no false negatives.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotelytics.llm.addresses import AddressedTable
from quotelytics.llm.arrays import concat_ranges, batch_slices
from quotelytics.llm.cgk import WalkKeys, closest_substrings
from quotelytics.llm.tasks import map_batches, share, iter_text_slices
from quotelytics.llm.words import Words, ngram_hashes
from quotelytics.session import materialize
from quotelytics.sources.tables import empty, schema_of

MAX_PASSAGE_WORDS = 64
MAX_BROADCAST_LEAKS = 500_000
_PAIR_BITS = 21
_WINDOW_BATCH_SIZE = 256
_CANDIDATE_BATCH_SIZE = 1 << 15
_MATCH_SCHEMA = "item_id long, distance int, end_word long"

Passage = tuple[int | None, np.ndarray]


@dataclass(frozen=True)
class LeakRule:
    """Criteria for matching a benchmark item.

    Up to ``max_edit_rate`` of an item's words may be inserted, deleted or substituted. Exact
    matches are always found; recall at the maximum edit rate is about ``target_recall``. Items over
    64 words are split evenly into passages, any of which counts as a match. Items shorter than
    ``min_words`` are skipped because they are too common to indicate contamination.

    Each broadcast holds at most ``passages_per_pass`` passages. Larger benchmarks take more passes.
    """

    max_edit_rate: float = 0.2
    target_recall: float = 0.99
    min_words: int = 8
    passages_per_pass: int = 10_000
    seed: int = 42

    def __post_init__(self) -> None:
        if not (
            0 <= self.max_edit_rate <= 0.25
            and 0 < self.target_recall < 1 < self.min_words
        ):
            raise ValueError(
                "use an edit rate up to 0.25, a recall below 1 and 2 words or more"
            )


def find_leaks(
    documents: DataFrame, benchmark: DataFrame, rule: LeakRule = LeakRule()
) -> DataFrame:
    """Return a row per ``benchmark`` (``item_id``, ``text``) passage found in a document's ``text``.

    Output columns are ``doc_id``, ``text_hash`` (distinguishes rows with the same ID), ``item_id``,
    the edit ``distance`` of the closest match, and ``end_word`` (that match's end offset in words).
    Texts are searched in full. Null and empty texts on either side never match. The result is
    materialized to avoid recomputation.
    """
    leaks_df = _find_leaks_by_key(documents, _row_key(), benchmark, rule)
    return leaks_df.select("key.*", "item_id", "distance", "end_word")


def contamination_report(
    documents: DataFrame, benchmark: DataFrame, rule: LeakRule = LeakRule()
) -> DataFrame:
    """Return each row's ``doc_id``, ``contaminated`` flag, and closest ``item_id`` and ``distance``.

    The last two are null for clean rows, and ties are broken by the lowest item ID. Duplicate rows
    and rows with a null ID each get a result. Other columns are ignored.
    """
    best_matches_df = _select_best_matches(find_leaks(documents, benchmark, rule))
    return (
        documents.select(_row_key())
        .join(best_matches_df, "key", "left")
        .select("key.doc_id", F.col("best").isNotNull().alias("contaminated"), "best.*")
        .select("doc_id", "contaminated", "item_id", "distance")
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, rule: LeakRule = LeakRule()
) -> DataFrame:
    """Drop rows that match a benchmark item, preserving all columns.

    Null and empty texts are kept, and duplicate rows are kept or dropped together. Text is never
    shuffled, regardless of how many rows are dropped; see ``AddressedTable``.
    """
    table = AddressedTable(documents)
    leaks_df = _find_leaks_by_key(table.rows, table.address, benchmark, rule)
    return table.without(leaks_df.select(F.col("key").alias("address")))


class PassageIndex:
    """One LSH table per passage length, plus a bitmask of the lengths each bigram occurs in."""

    def __init__(self, passages: list[Passage], rule: LeakRule) -> None:
        self.item_ids = pa.array([item_id for item_id, _ in passages], pa.int64())
        self._pair_lengths = np.zeros(1 << _PAIR_BITS, np.uint64)
        by_length = defaultdict(dict)
        for passage_index, (_, words) in enumerate(passages):
            by_length[len(words)][passage_index] = words
            self._pair_lengths[_bigram_buckets(words)[:-1]] |= np.uint64(
                1 << len(words) - 1
            )
        self._tables = {
            length: _KeyTable(group, rule) for length, group in by_length.items()
        }

    def search(self, texts: list[bytes]) -> np.ndarray:
        """Return each text-passage pair's best match as (text index, passage index, distance, end)."""
        words = Words(texts)
        buckets = _bigram_buckets(words.hashes)
        length_masks = self._pair_lengths.take(buckets)
        hit_positions = np.flatnonzero(length_masks)
        length_masks = length_masks[hit_positions]
        matches = [np.zeros((0, 4), np.int64)]
        for length, table in self._tables.items():
            positions = hit_positions[length_masks & np.uint64(1 << length - 1) > 0]
            starts = table.possible_starts(positions, buckets[positions])
            for offset in range(0, len(starts), _WINDOW_BATCH_SIZE):
                matches += table.copies(
                    words, starts[offset : offset + _WINDOW_BATCH_SIZE]
                )
        sorted_matches = np.unique(np.vstack(matches), axis=0)
        return sorted_matches[
            np.unique(sorted_matches[:, :2], axis=0, return_index=True)[1]
        ]


class _KeyTable:
    """Equal-length passages, indexed by sorted LSH keys."""

    def __init__(self, passages: dict[int, np.ndarray], rule: LeakRule) -> None:
        self._numbers = np.array([*passages])
        self._words = np.array([*passages.values()])
        self._length = self._words.shape[1]
        self._edits = int(rule.max_edit_rate * self._length)
        min_distinct_bigrams = min(
            len(set(_bigram_buckets(words)[:-1])) for words in self._words
        )
        self._distinct_pairs = min_distinct_bigrams - 2 * self._edits
        self._walks = WalkKeys.for_recall(
            self._length, self._edits, rule.target_recall, rule.seed
        )
        batches = np.array_split(self._words, len(passages) // _WINDOW_BATCH_SIZE + 1)
        keys = np.vstack([self._walks.keys(batch) for batch in batches])
        order = np.argsort(keys, axis=None)
        self._keys = keys.ravel()[order]
        self._rows = (order // keys.shape[1]).astype(np.int32)

    def possible_starts(self, positions: np.ndarray, buckets: np.ndarray) -> np.ndarray:
        """Return candidate window starts, given the positions and hash buckets of matching bigrams.

        A window needs enough matching bigrams, both in total and distinct. The distinct count
        filters out text that only repeats a common bigram.
        """
        min_bigrams = self._length - 1 - 2 * self._edits
        max_offset = self._length + self._edits - 2
        min_starts = np.maximum(positions[min_bigrams - 1 :] - max_offset, 0)
        max_starts = positions[: len(min_starts)]
        min_starts[1:] = np.maximum(min_starts[1:], max_starts[:-1] + 1)
        starts = concat_ranges(min_starts, np.maximum(max_starts + 1 - min_starts, 0))
        if not len(starts):
            return starts
        # A bigram counts as distinct in windows that cover it and start after its previous occurrence.
        order = np.argsort(buckets, kind="stable")
        previous = np.where(
            np.diff(buckets[order], prepend=-1) == 0, np.roll(positions[order], 1), -1
        )
        distinct_from = np.sort(np.maximum(positions[order] - max_offset, previous + 1))
        distinct_counts = np.searchsorted(
            distinct_from, starts, "right"
        ) - np.searchsorted(positions, starts)
        return starts[distinct_counts >= self._distinct_pairs]

    def copies(self, words: Words, starts: np.ndarray) -> Iterator[np.ndarray]:
        """Yield verified matches for the windows at ``starts``, as ``PassageIndex.search`` rows."""
        keys = self._walks.keys(_extract_windows(words, starts, 0, self._length))
        key_offsets = np.searchsorted(self._keys, keys.ravel())
        counts = np.searchsorted(self._keys, keys.ravel(), "right") - key_offsets
        starts = np.repeat(starts, keys.shape[1])
        for batch in batch_slices(counts, _CANDIDATE_BATCH_SIZE):
            rows = self._rows[concat_ranges(key_offsets[batch], counts[batch])]
            candidates = np.unique(
                np.repeat(starts[batch], counts[batch]) * len(self._words) + rows
            )
            if len(candidates):
                yield self._verified(words, *np.divmod(candidates, len(self._words)))

    def _verified(
        self, words: Words, starts: np.ndarray, rows: np.ndarray
    ) -> np.ndarray:
        regions = _extract_windows(
            words, starts, -self._edits, self._length + 2 * self._edits
        )
        distances, ends = closest_substrings(self._words[rows], regions)
        text_indices = words.owners[starts]
        ends += starts - self._edits - words.offsets[text_indices]
        matches = np.column_stack([text_indices, self._numbers[rows], distances, ends])
        return matches[distances <= self._edits]


def _extract_windows(
    words: Words, starts: np.ndarray, begin: int, end: int
) -> np.ndarray:
    """Return word hashes at offsets ``[begin, end)`` from each start, zero-padded outside its text."""
    positions = starts[:, None] + np.arange(begin, end)
    text_indices = words.owners[starts, None]
    in_bounds = (positions >= words.offsets[text_indices]) & (
        positions < words.offsets[text_indices + 1]
    )
    return words.hashes.take(positions, mode="clip") * in_bounds


def _bigram_buckets(hashes: np.ndarray) -> np.ndarray:
    return (ngram_hashes(hashes, 2) >> (64 - _PAIR_BITS)).view(np.int64)


def _iter_passages(benchmark: DataFrame, rule: LeakRule) -> Iterator[Passage]:
    items_df = benchmark.select(
        F.col("item_id").cast("long"), F.col("text").cast("string")
    )
    for item_id, text in items_df.dropna(subset="text").toLocalIterator():
        words = Words([text.encode()]).hashes
        if len(words) >= rule.min_words:
            for passage in np.array_split(words, -(-len(words) // MAX_PASSAGE_WORDS)):
                yield item_id, passage


def _find_leaks_by_key(
    documents: DataFrame, key: Column, benchmark: DataFrame, rule: LeakRule
) -> DataFrame:
    """Find and materialize passage matches, each with the ``key`` of its document row."""
    texts_df = documents.select(key.alias("key"), F.col("text").cast("string"))
    schema = f"{schema_of(texts_df.select('key'))}, {_MATCH_SCHEMA}"
    passages = _iter_passages(benchmark, rule)
    leak_dfs = [empty(documents.sparkSession, schema)]
    while batch := list(islice(passages, rule.passages_per_pass)):
        leak_dfs.append(
            materialize(
                _search_passages(texts_df, PassageIndex(batch, rule), schema), "leaks"
            )
        )
    return reduce(DataFrame.unionByName, leak_dfs)


def _search_passages(
    texts_df: DataFrame, index: PassageIndex, schema: str
) -> DataFrame:
    broadcast_index = share(texts_df.sparkSession, index)

    def search_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for rows, texts in iter_text_slices(batch["text"]):
            text_indices, passage_indices, distances, ends = (
                broadcast_index.value.search(texts).T.copy()
            )
            yield pa.record_batch(
                {
                    "key": batch["key"][rows].take(text_indices),
                    "item_id": broadcast_index.value.item_ids.take(passage_indices),
                    "distance": distances.astype(np.int32),
                    "end_word": ends,
                }
            )

    return map_batches(texts_df, search_batch, schema)


def _row_key() -> Column:
    text_hash = F.xxhash64(F.col("text").cast("string")).alias("text_hash")
    return F.struct(F.col("doc_id").cast("long").alias("doc_id"), text_hash).alias(
        "key"
    )


def _select_best_matches(leaks_df: DataFrame) -> DataFrame:
    """Return the ``best`` match per row ``key``, with a broadcast hint if the leak count is small."""
    best_matches_df = leaks_df.groupBy(
        F.struct("doc_id", "text_hash").alias("key")
    ).agg(F.min(F.struct("distance", "item_id")).alias("best"))
    return (
        F.broadcast(best_matches_df)
        if leaks_df.count() <= MAX_BROADCAST_LEAKS
        else best_matches_df
    )
