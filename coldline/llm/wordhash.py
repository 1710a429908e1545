"""64-bit hashes of words and word windows over whole Arrow text columns.

A word hash is a polynomial over its UTF-8 bytes; a window hash is a polynomial
over its word hashes, taken from prefix sums, so every window costs the same
whatever its width. All arithmetic wraps at 64 bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 2 << 20
BYTE_BASE = 0x9E3779B97F4A7C15
WORD_BASE = 0xD6E8FEB86659FD93
SPACE_BYTES = np.array([9, 10, 11, 12, 13, 32])


@lru_cache(maxsize=2)
def _byte_values(fold_case: bool) -> np.ndarray:
    """A random value per byte, 0 for white space; A-Z may share those of a-z."""
    values = np.random.default_rng(20240229).integers(1, 2**64, 256, dtype=np.uint64)
    values[SPACE_BYTES] = 0
    if fold_case:
        values[65:91] = values[97:123]
    return values


_POWERS: dict[int, np.ndarray] = {}


def powers(base: int, n: int) -> np.ndarray:
    """base**0 ... base**(n-1), kept for the next call."""
    have = _POWERS.get(base)
    if have is None or len(have) < n:
        size = 1 << max(16, (n - 1).bit_length())
        steps = np.full(size, base, dtype=np.uint64)
        steps[0] = 1
        have = _POWERS[base] = np.multiply.accumulate(steps)
    return have[:n]


def inverse(base: int) -> int:
    return pow(base, -1, 1 << 64)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole value."""
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(32))


def blocks(texts: pa.Array, block_bytes: int = BLOCK_BYTES
           ) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a text column into runs of rows of about ``block_bytes`` (one row at least).

    Yields first row, end row, their UTF-8 bytes and the rows' offsets in them.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    if not len(texts):
        return
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    first = 0
    while first < len(texts):
        end = int(np.searchsorted(offsets, offsets[first] + block_bytes, "right")) - 1
        end = min(max(end, first + 1), len(texts))
        yield (first, end, data[offsets[first]:offsets[end]],
               offsets[first:end + 1] - offsets[first])
        first = end


def word_starts(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Byte position of each word, and each row's first word (one more entry at the end)."""
    solid = _byte_values(False)[data] != 0
    begins = solid.copy()
    begins[1:] &= ~solid[:-1]
    rows = offsets[:-1][offsets[:-1] < len(data)]
    begins[rows] = solid[rows]
    starts = np.flatnonzero(begins)
    return starts, np.searchsorted(starts, offsets)


def word_hashes(data: np.ndarray, offsets: np.ndarray, fold_case: bool = False
                ) -> tuple[np.ndarray, np.ndarray]:
    """Hash of each word, and each row's first word (one more entry at the end)."""
    starts, first_word = word_starts(data, offsets)
    if not len(starts):
        return np.empty(0, np.uint64), first_word
    terms = _byte_values(fold_case)[data] * powers(BYTE_BASE, len(data))
    sums = np.add.reduceat(terms, starts)
    return mix(sums * powers(inverse(BYTE_BASE), len(data))[starts]), first_word


def window_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """Hash of the ``width`` words from each position on; rows are not told apart."""
    n = len(words) - width + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    sums = np.zeros(len(words) + 1, np.uint64)
    np.cumsum(words * powers(WORD_BASE, len(words)), out=sums[1:])
    return mix((sums[width:] - sums[:n]) * powers(inverse(WORD_BASE), n))


def words_left(first_word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each word: its position in its row, and the words from it to the row's end."""
    counts = np.diff(first_word)
    position = np.arange(first_word[-1]) - np.repeat(first_word[:-1], counts)
    return position, np.repeat(counts, counts) - position
