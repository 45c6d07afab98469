"""Words of texts and hashes of runs of words, shared by the text operators.

Words are runs of bytes other than ASCII white space, so ``bytes.split`` cuts
them exactly as the pattern ``[^\\x20\\x09-\\x0D]+`` does. Functions here work on
slices of a few thousand documents at a time, which bounds a task's memory.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property, lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa

SLICE_BYTES = 1 << 20
MULTIPLIERS = (0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93)


def as_bytes(column: pa.Array | pa.ChunkedArray) -> list[bytes]:
    """UTF-8 bytes of each text; null counts as an empty text."""
    return [x or b"" for x in column.cast(pa.large_binary()).to_pylist()]


def hash_words(words: list[bytes]) -> np.ndarray:
    """A keyed 64-bit hash of each word, the same in every process."""
    column = np.empty(len(words), object)
    column[:] = words
    return pd.util.hash_array(column, categorize=False)


@lru_cache(maxsize=4)
def _powers(multiplier: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    inverse = pow(multiplier, -1, 1 << 64)
    both = []
    for base in (multiplier, inverse):
        steps = np.full(size, base, np.uint64)
        steps[0] = 1
        both.append(np.multiply.accumulate(steps))
    return both[0], both[1]


def hash_windows(hashes: np.ndarray, width: int, multiplier: int = MULTIPLIERS[0]) -> np.ndarray:
    """Hash of every run of ``width`` words: differences of one running sum, so any width costs the same."""
    n = len(hashes) - width + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    powers, inverses = _powers(multiplier, 1 << (len(hashes) - 1).bit_length() if len(hashes) > 1 else 1)
    sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes * powers[:len(hashes)], out=sums[1:])
    return (sums[width:] - sums[:n]) * inverses[:n]


@dataclass
class Slice:
    """Consecutive documents with their words laid end to end."""

    first: int
    words: list[bytes]
    lengths: np.ndarray

    @cached_property
    def starts(self) -> np.ndarray:
        return np.cumsum(self.lengths) - self.lengths

    @cached_property
    def hashes(self) -> np.ndarray:
        return hash_words(self.words)

    @cached_property
    def position(self) -> np.ndarray:
        """Each word's place in its document."""
        return np.arange(len(self.words)) - np.repeat(self.starts, self.lengths)

    @cached_property
    def left(self) -> np.ndarray:
        """Words from each word to the end of its document, itself included."""
        return np.repeat(self.lengths, self.lengths) - self.position

    def per_document(self, values: np.ndarray) -> np.ndarray:
        """Sum of a value of each word over each document."""
        sums = np.zeros(len(self.words) + 1, np.int64)
        np.cumsum(values, out=sums[1:])
        return sums[self.starts + self.lengths] - sums[self.starts]


def slices(texts: Iterable[bytes], split: Callable[[bytes], list[bytes]] = bytes.split) -> Iterator[Slice]:
    """Cut texts into slices of about SLICE_BYTES; a document is never divided."""
    words: list[bytes] = []
    lengths: list[int] = []
    first = size = 0
    for i, text in enumerate(texts):
        own = split(text)
        words += own
        lengths.append(len(own))
        size += len(text)
        if size >= SLICE_BYTES:
            yield Slice(first, words, np.array(lengths, np.int64))
            words, lengths, first, size = [], [], i + 1, 0
    if lengths:
        yield Slice(first, words, np.array(lengths, np.int64))


def cover(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Which of ``size`` places lie in any of the half-open ranges."""
    steps = np.bincount(starts, minlength=size + 1) - np.bincount(ends, minlength=size + 1)
    return np.cumsum(steps)[:size] > 0


def member(values: np.ndarray, ordered: np.ndarray) -> np.ndarray:
    """Which values occur in a sorted array."""
    if not len(ordered):
        return np.zeros(len(values), bool)
    at = np.searchsorted(ordered, values)
    at[at == len(ordered)] = 0
    return ordered[at] == values
