"""Split text into words on ASCII whitespace, and hash words and word n-grams."""

from __future__ import annotations

from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.llm.arrays import (
    GOLDEN_GAMMA,
    get_bytes_and_offsets,
    make_uint64_reader,
    sizes_to_offsets,
    concat_ranges,
    mix64,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Words up to this many bytes use vectorized hashing, eight bytes at a time. Longer words are
# hashed individually.
_SHORT_WORD_BYTES = 32


def word_count(text: Column | str) -> Column:
    """Count the words in a text column, returning 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the ASCII whitespace bytes."""
    return (data == 0x20) | (data - np.uint8(0x09) <= 0x0D - 0x09)


class Words:
    """The words in a batch of texts, stored as spans of one byte array. Null texts have no words.

    For text ``i``, ``byte_offsets[i : i + 2]`` is its byte range, which ends with an appended
    newline, and ``offsets[i : i + 2]`` is its word index range.
    """

    def __init__(self, texts: pa.Array, fold_case: bool = False):
        binary_texts = (
            (pc.ascii_lower(texts) if fold_case else texts)
            .cast(pa.binary())
            .fill_null(b"")
        )
        self.data, self.byte_offsets = get_bytes_and_offsets(
            pc.binary_join_element_wise(binary_texts, b"", b"\n")
        )
        boundaries = np.flatnonzero(np.diff(is_space(self.data), prepend=True))
        self.starts = boundaries[0::2].copy()
        self.ends = boundaries[1::2].copy()
        self.offsets = np.searchsorted(self.starts, self.byte_offsets)
        self.counts = np.diff(self.offsets)

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word."""
        starts = self.starts
        sizes = self.ends - self.starts
        read_uint64 = make_uint64_reader(self.data)
        hashes = mix64(
            sizes.view(np.uint64) * GOLDEN_GAMMA ^ read_uint64(starts, sizes)
        )
        pending = np.flatnonzero(sizes > 8)
        for offset in range(8, _SHORT_WORD_BYTES, 8):
            chunks = read_uint64(starts[pending] + offset, sizes[pending] - offset)
            hashes[pending] = mix64(hashes[pending] ^ chunks)
            pending = pending[sizes[pending] > offset + 8]
        for i in pending:
            hashes[i] = xxhash.xxh3_64_intdigest(
                self.data[self.starts[i] : self.ends[i]]
            )
        return hashes

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return hashes, first-word indices and per-text offsets for n-grams of ``width`` words."""
        counts = np.maximum(self.counts - width + 1, 0)
        starts = concat_ranges(self.offsets[:-1], counts)
        return (
            window_hashes(self.hashes, width)[starts],
            starts,
            sizes_to_offsets(counts),
        )


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return a 64-bit hash for each sliding window of ``width`` consecutive hashes."""
    num_windows = max(len(hashes) - width + 1, 0)
    combined = hashes[:num_windows].copy()
    for offset in range(1, width):
        combined *= GOLDEN_GAMMA
        combined += hashes[offset : offset + num_windows]
    return mix64(combined)
