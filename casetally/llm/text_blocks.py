"""Array views of Arrow text columns for operators that measure or hash whole texts in bulk."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20
_SPACE = np.isin(np.arange(256), [32, 9, 10, 11, 12, 13])
#: A random 64-bit number for each byte, the same for A-Z and a-z.
_BYTE_CODES = np.random.default_rng(20).integers(0, 2**64, 256, dtype=np.uint64)
_EXACT_CODES = _BYTE_CODES.copy()
_BYTE_CODES[65:91] = _BYTE_CODES[97:123]
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 2**64))
_powers: dict[str, np.ndarray] = {}


def _power(base: np.uint64, n: int) -> np.ndarray:
    """base**0 .. base**n modulo 2**64."""
    known = _powers.get(str(base))
    if known is None or len(known) <= n:
        steps = np.full(max(n, BLOCK_BYTES) + 1, base, np.uint64)
        steps[0] = 1
        known = np.cumprod(steps)
        if n <= 4 * BLOCK_BYTES:
            _powers[str(base)] = known
    return known


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers evenly (a one-to-one mapping)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@dataclass
class TextBlock:
    """The UTF-8 bytes of neighbouring rows; row i holds data[offsets[i]:offsets[i + 1]]."""

    first_row: int
    data: np.ndarray
    offsets: np.ndarray

    def sums(self, flags: np.ndarray) -> np.ndarray:
        """How many bytes of each row are flagged."""
        total = np.zeros(len(flags) + 1, np.int64)
        np.cumsum(flags, out=total[1:])
        return total[self.offsets[1:]] - total[self.offsets[:-1]]

    def words(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start and end of every word, and for each row the number of words before it (one more at the end)."""
        inside = ~_SPACE[self.data]
        before = np.zeros(len(inside) + 1, bool)
        before[1:] = inside
        before[self.offsets] = False
        after = np.zeros(len(inside) + 1, bool)
        after[:-1] = inside
        after[self.offsets] = False
        starts = np.flatnonzero(inside & ~before[:-1])
        ends = np.flatnonzero(inside & ~after[1:]) + 1
        return starts, ends, np.searchsorted(starts, self.offsets)

    def word_hashes(self, starts: np.ndarray, ends: np.ndarray, fold: bool = True) -> np.ndarray:
        """A 64-bit hash of each word, in which A-Z count as a-z unless `fold` is off.

        Differences of one running sum give the hash of any byte range, so the
        cost doesn't depend on the number of words.
        """
        total = np.zeros(len(self.data) + 1, np.uint64)
        np.cumsum((_BYTE_CODES if fold else _EXACT_CODES)[self.data] * _power(_BASE, len(self.data))[: len(self.data)], out=total[1:])
        return mix((total[ends] - total[starts]) * _power(_INVERSE, len(self.data))[starts])


def text_blocks(column: pa.Array | pa.ChunkedArray) -> Iterator[TextBlock]:
    """Cut a text column into blocks of about a megabyte; a longer text is a block of its own.

    A missing text counts as empty.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.fill_null("").cast(pa.large_string())
    if isinstance(column, pa.ChunkedArray):
        column = pa.concat_arrays(column.chunks)
    if not len(column):
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + BLOCK_BYTES, "right")) - 1)
        end = min(end, len(column))
        yield TextBlock(row, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row])
        row = end


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """A 64-bit hash of every run of `size` words; of the whole text, if it has fewer words."""
    n = min(size, len(words))
    if not n:
        return np.zeros(0, np.uint64)
    out = np.full(len(words) - n + 1, n, np.uint64)
    for i in range(n):
        out = out * _BASE + words[i : len(words) - n + 1 + i]
    return mix(out)
