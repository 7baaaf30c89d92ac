"""Length-limited canonical Huffman codes, packed into independently decodable blocks."""

import numpy as np

from quotelytics.llm.arrays import sizes_to_offsets

MAX_LENGTH = 24


def code_lengths(counts: np.ndarray, max_length: int) -> np.ndarray:
    """Return each symbol's optimal code length, at most ``max_length``, or 0 if it is unused.

    Uses the package-merge algorithm of Larmore and Hirschberg (1990).
    """
    used_symbols = np.flatnonzero(counts)
    if not 1 <= max_length <= MAX_LENGTH or len(used_symbols) > 1 << max_length:
        raise ValueError(
            f"cannot code {len(used_symbols)} symbols in up to {max_length} bits"
        )
    used_symbols = used_symbols[np.argsort(counts[used_symbols], kind="stable")]
    leaves = counts[used_symbols].astype(np.int64)
    weights, leaf_masks = leaves[:0], []
    for _ in range(max_length):
        merged = np.hstack(
            [leaves, weights[: len(weights) // 2 * 2].reshape(-1, 2).sum(axis=1)]
        )
        order = np.argsort(merged, kind="stable")
        weights = merged[order]
        leaf_masks.append(order < len(leaves))

    lengths = np.zeros(len(counts), np.uint8)
    num_selected = max(2 * len(used_symbols) - 2, 1)
    for is_leaf in reversed(leaf_masks):
        lengths[used_symbols[: is_leaf[:num_selected].sum()]] += 1
        num_selected = 2 * np.count_nonzero(~is_leaf[:num_selected])
    return lengths


class CanonicalCode:
    """The canonical prefix code for ``lengths``, with codes ordered by length, then by symbol."""

    def __init__(self, lengths: np.ndarray) -> None:
        self.lengths = lengths
        self._longest = int(lengths.max(initial=1))
        symbols = np.flatnonzero(lengths)
        self._symbols = symbols[np.argsort(lengths[symbols], kind="stable")]
        self._spans = 1 << (self._longest - lengths[self._symbols].astype(np.int64))
        self._codes = np.zeros(len(lengths), np.uint64)
        self._codes[self._symbols] = sizes_to_offsets(self._spans)[:-1]
        self._codes <<= np.uint64(64 - self._longest)

    def encode(self, symbols: np.ndarray, block_size: int) -> tuple[bytes, np.ndarray]:
        """Return the encoded ``symbols``, padded to a 32-bit boundary, and each block's bit offset."""
        bit_lengths = self.lengths.take(symbols)
        if not bit_lengths.all():
            raise ValueError("a symbol has no code")
        if not len(symbols):
            return b"", np.zeros(0, np.int64)
        offsets = sizes_to_offsets(bit_lengths)
        starts = offsets[:-1]
        # A code may span two 32-bit words, so align it within a 64-bit value that covers both.
        aligned_codes = self._codes.take(symbols) >> (starts & 31).view(np.uint64)
        first_indices = np.flatnonzero(np.diff(starts >> 5, prepend=-1))
        word_pairs = np.bitwise_or.reduceat(aligned_codes, first_indices)
        words = np.append(word_pairs >> 32, np.uint64(0))
        words[1:] |= word_pairs & 0xFFFFFFFF
        return (
            words[: (offsets[-1] + 31) // 32].astype(">u4").tobytes(),
            starts[::block_size].copy(),
        )

    def decode(
        self, encoded: bytes, block_offsets: np.ndarray, block_size: int, count: int
    ) -> np.ndarray:
        """Decode the first ``count`` symbols from the blocks at ``block_offsets``, given in bits.

        Decoding is vectorised across blocks, with one table lookup per symbol.
        """
        table = np.zeros(1 << self._longest, np.uint32)
        entries = np.repeat(
            self._symbols << 5 | self.lengths[self._symbols], self._spans
        )
        table[: len(entries)] = entries
        padded = bytes(encoded) + bytes(4)
        windows = np.ndarray(len(encoded) + 1, ">u4", padded, strides=1).astype(
            np.uint32
        )
        positions = block_offsets.astype(np.int64)
        decoded = np.empty((block_size, len(positions)), np.uint32)
        for entry in decoded:
            lookahead = windows.take(positions >> 3, mode="clip") << (
                positions & 7
            ).astype(np.uint32)
            entry[:] = table.take(lookahead >> (32 - self._longest))
            positions += entry & 31
        decoded >>= 5
        return decoded.T.ravel()[:count]
