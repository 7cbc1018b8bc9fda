"""Length-limited canonical Huffman coding with independently decodable blocks."""

from __future__ import annotations

from functools import cached_property

import numpy as np

from tillhouse.llm.arrays import sizes_to_offsets, is_run_start

# A code plus its bit offset within the first byte (up to 7) must fit in 32 bits.
MAX_CODE_LENGTH = 24


def compute_code_lengths(counts: np.ndarray, max_length: int) -> np.ndarray:
    """Compute optimal code lengths up to ``max_length``. Unused symbols get length 0.

    Uses the package-merge algorithm of Larmore and Hirschberg (1990).
    """
    symbols = np.flatnonzero(counts)
    if not 0 < max_length <= MAX_CODE_LENGTH or len(symbols) > 2**max_length:
        raise ValueError(
            f"{len(symbols)} symbols cannot be given codes of up to {max_length} bits"
        )
    symbols = symbols[np.argsort(counts[symbols], kind="stable")]
    leaves = counts[symbols].astype(np.int64)
    items, levels = leaves[:0], []
    for _ in range(max_length):
        packages = items[: len(items) // 2 * 2].reshape(-1, 2).sum(axis=1)
        merged = np.concatenate([leaves, packages])
        order = np.argsort(merged, kind="stable")
        items = merged[order]
        levels.append(order < len(leaves))
    lengths = np.zeros(len(counts), np.uint8)
    n_selected = max(2 * len(leaves) - 2, 1)
    for is_leaf in reversed(levels):
        n_leaves = int(is_leaf[:n_selected].sum())
        lengths[symbols[:n_leaves]] += 1
        n_selected = 2 * (n_selected - n_leaves)
    return lengths


class HuffmanCode:
    """Canonical Huffman code for the given lengths, with codes ordered by length, then symbol."""

    def __init__(self, lengths: np.ndarray):
        self.lengths = lengths
        self._longest = int(lengths.max(initial=1))
        by_length = np.argsort(lengths, kind="stable").astype(np.uint32)
        self._symbols = by_length[lengths[by_length] > 0]
        # Lookup table entries per symbol: one per maximum-length bit string prefixed by its code.
        self._shares = 1 << (self._longest - lengths[self._symbols].astype(np.int64))

    @cached_property
    def codes(self) -> np.ndarray:
        """Each symbol's code, left-aligned in a 64-bit integer."""
        codes = np.zeros(len(self.lengths), np.uint64)
        codes[self._symbols] = sizes_to_offsets(self._shares)[:-1]
        return codes << np.uint64(64 - self._longest)

    @cached_property
    def _table(self) -> np.ndarray:
        """Lookup table from each maximum-length bit string to the symbol whose code prefixes it."""
        return np.repeat(self._symbols, self._shares)

    def encode(self, symbols: np.ndarray, block_size: int) -> tuple[bytes, np.ndarray]:
        """Return the MSB-first bitstream and the bit offset of every ``block_size``-th symbol."""
        offsets = sizes_to_offsets(self.lengths[symbols])
        starts, n_bits = offsets[:-1], int(offsets[-1])
        # Sum codes that start in the same 32-bit word, including bits that spill into the next.
        shifted = self.codes[symbols] >> (starts & 31).view(np.uint64)
        sums = np.add.reduceat(shifted, np.flatnonzero(is_run_start(starts >> 5)))
        words = np.zeros(len(sums) + 1, np.uint32)
        words[:-1] = sums >> np.uint64(32)
        words[1:] |= sums.astype(np.uint32)
        return (
            words.astype(">u4").tobytes()[: (n_bits + 7) // 8],
            starts[::block_size].copy(),
        )

    def decode(
        self, bits: bytes, block_offsets: np.ndarray, block_size: int
    ) -> np.ndarray:
        """Decode ``block_size`` symbols from each bit offset, vectorized across blocks.

        An incomplete final block is padded with arbitrary symbols.
        """
        padded = bits + bytes(4)
        windows = np.ndarray(len(bits) + 1, ">u4", padded, strides=(1,)).astype(
            np.uint32
        )
        positions = block_offsets.astype(np.int64)
        symbols = np.empty((block_size, len(positions)), np.uint32)
        for row in symbols:
            lookahead = windows.take(positions >> 3, mode="clip") << (
                positions & 7
            ).astype(np.uint32)
            row[:] = self._table.take(lookahead >> np.uint32(32 - self._longest))
            positions += self.lengths.take(row)
        return symbols.T.ravel()
