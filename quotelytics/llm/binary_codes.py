"""Binary codes for inner-product search, and an index for Hamming radius queries."""

from dataclasses import dataclass

import numpy as np

from quotelytics.llm.arrays import sizes_to_offsets, concat_ranges

_ROTATION_STEPS = 30


@dataclass(frozen=True)
class BinaryCoder:
    """Maps vectors to codes that are close in Hamming distance if their inner product is large.

    Items are scaled into the unit ball and augmented with one coordinate that gives them unit norm.
    Queries are 0 in that coordinate, so the nearest item is the one with the largest inner product.
    """

    largest_norm: float
    centre: np.ndarray
    projection: np.ndarray

    @classmethod
    def learn(
        cls, sample: np.ndarray, largest_norm: float, num_bits: int, seed: int
    ) -> "BinaryCoder":
        """Rotate the principal axes to minimise quantisation error (ITQ; Gong and Lazebnik, 2011).

        Codes with more bits than dimensions concatenate several randomly initialised rotations.
        """
        points = _augment_vectors(sample, largest_norm)
        centre = points.mean(axis=0)
        points -= centre
        num_components = min(num_bits, sample.shape[1])
        axes = np.linalg.eigh(points.T @ points).eigenvectors[:, -num_components:]
        rng = np.random.default_rng(seed)
        rotations = [
            _fit_rotation(points @ axes, rng)
            for _ in range(-(-num_bits // num_components))
        ]
        return cls(largest_norm, centre, (axes @ np.hstack(rotations))[:, :num_bits])

    def item_codes(self, vectors: np.ndarray) -> np.ndarray:
        """Encode each item vector as a row of 64-bit words."""
        return self._codes(_augment_vectors(vectors, self.largest_norm))

    def query_codes(self, vectors: np.ndarray) -> np.ndarray:
        """Encode each query vector as a row of 64-bit words."""
        unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
        return self._codes(np.pad(unit_vectors, ((0, 0), (0, 1))))

    def _codes(self, points: np.ndarray) -> np.ndarray:
        return np.packbits((points - self.centre) @ self.projection > 0, axis=1).view(
            np.int64
        )


class MultiIndex:
    """Multi-index hashing (Norouzi et al., 2012), with one hash table per bit substring.

    Each substring gets a distance threshold, and the thresholds sum to ``radius + 1``. A code that
    differs from a query by at least the threshold in every substring is outside the radius, so
    probing each table at distances below its threshold gives no false negatives.
    """

    def __init__(self, codes: np.ndarray, radius: int) -> None:
        self._codes, self._radius = codes, radius
        num_bits = 64 * codes.shape[1]
        max_width = min(max(len(codes).bit_length() - 1, 4), 16)
        self._starts = np.linspace(0, num_bits, -(-num_bits // max_width) + 1).astype(
            np.int64
        )
        widths = np.diff(self._starts)
        self._place_values = 1 << concat_ranges(np.zeros_like(widths), widths)
        self._tables = np.arange(len(widths)) << max_width

        buckets = self._buckets(codes).ravel()
        self._rows = np.argsort(buckets) // len(widths)
        self._sizes = np.bincount(buckets, minlength=len(widths) << max_width)
        self._offsets = sizes_to_offsets(self._sizes)

        thresholds = (radius + len(widths) - np.arange(len(widths))) // len(widths)
        flip_masks = [
            np.flatnonzero(np.bitwise_count(np.arange(1 << width)) < threshold)
            for width, threshold in zip(widths, thresholds)
        ]
        self._flips = np.hstack(flip_masks)
        self._flip_counts = [len(masks) for masks in flip_masks]

    def within_radius(self, code: np.ndarray) -> np.ndarray:
        """Return the sorted row indices of all codes within the Hamming radius of ``code``."""
        probes = (
            np.repeat(self._buckets(code[None])[0], self._flip_counts) ^ self._flips
        )
        seen = np.zeros(len(self._codes), bool)
        seen[
            self._rows.take(
                concat_ranges(self._offsets.take(probes), self._sizes.take(probes))
            )
        ] = True
        candidates = np.flatnonzero(seen)
        return candidates[
            code_distances(self._codes.take(candidates, axis=0), code) <= self._radius
        ]

    def _buckets(self, codes: np.ndarray) -> np.ndarray:
        values = np.unpackbits(codes.view(np.uint8), axis=1) * self._place_values
        return np.add.reduceat(values, self._starts[:-1], axis=1) | self._tables


def code_distances(codes: np.ndarray, code: np.ndarray) -> np.ndarray:
    """Return the Hamming distance from each row of ``codes`` to ``code``."""
    word_distances = (
        np.bitwise_count((column ^ word).view(np.uint64))
        for column, word in zip(codes.T, code)
    )
    return sum(word_distances, np.zeros(len(codes), np.int32))


def _augment_vectors(vectors: np.ndarray, largest_norm: float) -> np.ndarray:
    scaled = vectors / largest_norm
    return np.column_stack(
        [scaled, np.sqrt(np.maximum(1 - (scaled**2).sum(axis=1), 0))]
    )


def _fit_rotation(points: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    rotation = np.linalg.qr(rng.standard_normal((points.shape[1],) * 2)).Q
    for _ in range(_ROTATION_STEPS):
        u, _, vt = np.linalg.svd(points.T @ np.where(points @ rotation > 0, 1.0, -1.0))
        rotation = u @ vt
    return rotation
