"""Locality-sensitive hashing (LSH) for edit distance between equal-length word sequences.

At each step, a random walk emits the current word, then advances or stays based on a hash of the
word and the step. Two walks misaligned by an edit tend to realign and then stay aligned, so a
small edit distance becomes a small Hamming distance between the outputs (the CGK embedding;
Chakraborty, Goldenberg and Koucky, 2016). A key samples a few coordinates of one walk's output.
"""

from dataclasses import dataclass

import numpy as np

from quotelytics.llm.arrays import hash64

COORDINATES_PER_KEY = 3
KEYS_PER_WALK = 4
_WALK_BATCH_SIZE = 4
_TRIALS = 300
_PADDING = 0


@dataclass(frozen=True)
class WalkKeys:
    """Random walks over windows of ``length`` words, and the coordinates sampled from each."""

    length: int
    coins: np.ndarray
    coordinates: np.ndarray

    @classmethod
    def draw(cls, length: int, num_walks: int, rng: np.random.Generator) -> "WalkKeys":
        """Sample walks of about two steps per word. Later output would be mostly padding."""
        segment_size = max(2 * length // COORDINATES_PER_KEY, 1)
        num_steps = segment_size * COORDINATES_PER_KEY
        multipliers = (
            rng.integers(1 << 32, size=(num_steps, num_walks, 1), dtype=np.uint32) | 1
        )
        offsets = rng.integers(
            segment_size, size=(COORDINATES_PER_KEY, num_walks, KEYS_PER_WALK)
        )
        return cls(
            length,
            multipliers,
            offsets + np.arange(0, num_steps, segment_size)[:, None, None],
        )

    @classmethod
    def for_recall(
        cls, length: int, num_edits: int, recall: float, seed: int
    ) -> "WalkKeys":
        """Add walks until the keys reach ``recall`` on copies with ``num_edits`` random edits."""
        rng = np.random.default_rng([seed, length])
        originals = rng.integers(
            1, 1 << 32, size=(_TRIALS, length + num_edits), dtype=np.uint32
        )
        edited = _apply_random_edits(originals, length, num_edits, rng)
        walk_batches = []
        while not walk_batches or len(originals) > (1 - recall) * _TRIALS:
            walk_batches.append(cls.draw(length, _WALK_BATCH_SIZE, rng))
            keys = [
                walk_batches[-1].keys(rows[:, :length]) for rows in (originals, edited)
            ]
            unmatched = (keys[0] != keys[1]).all(axis=1)
            originals, edited = originals[unmatched], edited[unmatched]
        multipliers, coordinates = zip(
            *((batch.coins, batch.coordinates) for batch in walk_batches)
        )
        return cls(
            length,
            np.concatenate(multipliers, axis=1),
            np.concatenate(coordinates, axis=1),
        )

    def embed(self, windows: np.ndarray) -> np.ndarray:
        """Return the CGK embeddings of ``windows``, with shape (steps, walks, rows)."""
        padded = np.pad(
            windows.astype(np.uint32), ((0, 0), (0, 1)), constant_values=_PADDING
        )
        num_steps, num_walks, _ = self.coins.shape
        positions = np.tile(np.arange(len(windows)) * (self.length + 1), (num_walks, 1))
        embeddings = np.empty((num_steps, num_walks, len(windows)), np.uint32)
        for words, multiplier in zip(embeddings, self.coins):
            words[:] = padded.take(positions)
            # Padding hashes to 0, so a walk stops advancing once it passes the end of its window.
            positions += (words * multiplier) >> 31
        return embeddings

    def keys(self, windows: np.ndarray) -> np.ndarray:
        """Return a row of 64-bit LSH keys for each row of ``windows``."""
        embeddings = self.embed(windows)
        walk_indices = np.arange(embeddings.shape[1])[:, None]
        keys = np.arange(self.coordinates[0].size, dtype=np.uint64)[:, None] << 32
        for step_indices in self.coordinates:
            keys = hash64(
                keys ^ embeddings[step_indices, walk_indices].reshape(len(keys), -1)
            )
        return keys.T


def closest_substrings(
    patterns: np.ndarray, regions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the edit distance and end offset of each pattern's closest substring in its region."""
    columns = np.arange(regions.shape[1] + 1, dtype=np.int16)
    distances = np.zeros((len(regions), len(columns)), np.int16)
    for words in patterns.T:
        substitution_costs = distances[:, :-1] + (regions != words[:, None])
        distances += 1
        np.minimum(distances[:, 1:], substitution_costs, out=distances[:, 1:])
        distances = np.minimum.accumulate(distances - columns, axis=1) + columns
    return distances.min(axis=1), distances.argmin(axis=1)


def _apply_random_edits(
    rows: np.ndarray, length: int, num_edits: int, rng: np.random.Generator
) -> np.ndarray:
    """Apply random insertions, substitutions or deletions to each row's first ``length`` words."""
    columns = np.arange(rows.shape[1])
    for _ in range(num_edits):
        position = rng.integers(length, size=(len(rows), 1))
        shift = rng.integers(-1, 2, size=(len(rows), 1))
        source_indices = np.clip(
            columns + shift * (columns >= position), 0, columns[-1]
        )
        new_words = rng.integers(1, 1 << 32, size=(len(rows), 1), dtype=np.uint32)
        shifted = np.take_along_axis(rows, source_indices, axis=1)
        rows = np.where((columns == position) & (shift < 1), new_words, shifted)
    return rows
