"""What a worker remembers about words, found by their 64-bit hashes with array operations."""

from __future__ import annotations

from collections.abc import Iterable
from hashlib import blake2b

import numpy as np

from casetally.llm.text_blocks import TextBlock

SLOT_BITS = 22
#: The running sums behind block hashes are weak for longer words.
LONG = 64


class Growing:
    """An array that is extended in place; `used` values of it are set."""

    def __init__(self, kind: type):
        self.values, self.used = np.zeros(4096, kind), 0

    def extend(self, more: np.ndarray) -> None:
        end = self.used + len(more)
        if end > len(self.values):
            self.values = np.concatenate([self.values[: self.used], np.zeros(max(end, 2 * self.used) - self.used, self.values.dtype)])
        self.values[self.used : end] = more
        self.used = end


class WordPlaces:
    """Numbers words.  A slot remembers the last word whose hash leads there; one that has lost its slot is new again."""

    def __init__(self):
        self.hashes, self.places = np.zeros(1 << SLOT_BITS, np.uint64), np.zeros(1 << SLOT_BITS, np.int32)

    def find(self, hashes: np.ndarray, used: int) -> tuple[np.ndarray, np.ndarray]:
        """The number of each word, and where each new word stands first; new ones are numbered from `used` on."""
        slots = hashes >> np.uint64(64 - SLOT_BITS)
        at = self.places[slots]
        unknown = np.flatnonzero(self.hashes[slots] != hashes)
        new, first, which = np.unique(hashes[unknown], return_index=True, return_inverse=True)
        at[unknown] = used + which
        first = unknown[first]
        self.hashes[slots[first]] = new
        self.places[slots[first]] = used + np.arange(len(new))
        return at, first


def hash_words(block: TextBlock, starts: np.ndarray, ends: np.ndarray, fold: bool, as_written: Iterable[int] = ()) -> np.ndarray:
    """A hash of each word; A-Z count as a-z if `fold` is set, but not in long words and those numbered in `as_written`."""
    hashes = block.word_hashes(starts, ends, fold)
    for i in {*np.flatnonzero(ends - starts > LONG).tolist(), *as_written}:
        hashes[i] = int.from_bytes(blake2b(block.data[starts[i] : ends[i]].tobytes(), digest_size=8).digest())
    return hashes


def stretches(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """`lengths` values from each of `starts` on, one stretch after the other."""
    after = np.cumsum(lengths)
    at = np.repeat(starts - after + lengths, lengths)
    at += np.arange(len(at))
    return values[at]
