"""Simple-8b packing of unsigned integers into 64-bit words.

The top four bits of a word select how many values of which width share the
other 60. Selector 15 is an escape: the next word holds one value whole. Values
are packed in blocks of BLOCK, each of which starts a new word, so blocks can be
packed and unpacked side by side, and any one can be read alone by its offset.
"""

from __future__ import annotations

import numpy as np

BLOCK = 1024
COUNTS = np.array([60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1, 0, 1])
WIDTHS = np.array([1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60, 0, 64])
ESCAPE = 15


def _selectors(rows: np.ndarray) -> np.ndarray:
    """The selector that packs most values from each place on, for rows of blocks that end in zeros."""
    # The exponent of a float is the bit length; rounding can only make it one too long.
    widest = ((rows.astype(np.float64).view(np.int64) >> 52) - 1022).clip(1, 64).astype(np.uint8)
    chosen = np.full(rows.shape, ESCAPE, np.uint8)
    size = 1
    for selector in range(13, -1, -1):
        while size < COUNTS[selector]:
            step = min(size, COUNTS[selector] - size)
            widest[:, :-step] = np.maximum(widest[:, :-step], widest[:, step:])
            size += step
        np.copyto(chosen, np.uint8(selector), where=widest <= WIDTHS[selector])
    return chosen


def pack(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Words of the packed values, and for each block the number of words before it."""
    n = len(values)
    if not n:
        return np.empty(0, np.uint64), np.empty(0, np.int32)
    # Blocks stand in rows that end in zeros, so a word may reach past the end of its block.
    rows = np.zeros((-(-n // BLOCK), BLOCK + COUNTS[0]), np.uint64)
    rows[:, :BLOCK] = np.pad(values, (0, -n % BLOCK)).reshape(-1, BLOCK)
    selectors, flat = _selectors(rows).ravel(), rows.ravel()
    first = np.zeros(rows.size, bool)
    firsts = at = np.arange(len(rows)) * rows.shape[1]
    ends = at + np.minimum(BLOCK, n - np.arange(len(rows)) * BLOCK)
    while len(at):
        first[at] = True
        at = at + COUNTS[selectors[at]]
        inside = at < ends
        if not inside.all():
            at, ends = at[inside], ends[inside]
    starts = np.flatnonzero(first)
    codes = selectors[starts]
    places = np.cumsum(1 + (codes == ESCAPE)) - (1 + (codes == ESCAPE))
    words = np.zeros(int(places[-1]) + 1 + int(codes[-1] == ESCAPE), np.uint64)
    for code in np.unique(codes):
        own = np.flatnonzero(codes == code)
        word, at = np.full(len(own), int(code) << 60, np.uint64), starts[own]
        if code == ESCAPE:
            words[places[own] + 1] = flat[at]
        else:
            for k in range(COUNTS[code]):
                word |= flat[at + k] << np.uint64(k * WIDTHS[code])
        words[places[own]] = word
    return words, places[np.searchsorted(starts, firsts)].astype(np.int32)


def unpack(words: np.ndarray, offsets: np.ndarray, n: int) -> np.ndarray:
    """The ``n`` values that were packed."""
    if not n:
        return np.empty(0, np.uint64)
    codes = (words >> np.uint64(60)).astype(np.int64)
    real = np.ones(len(words), bool)
    # An escaped value may look like an escape itself, so it is told apart by what stands before it.
    for i in np.flatnonzero(codes == ESCAPE):
        if real[i]:
            real[i + 1] = False
    heads = np.flatnonzero(real)
    counts = COUNTS[codes[heads]]
    before = np.cumsum(counts) - counts
    block = np.searchsorted(offsets, heads, "right") - 1
    rows = np.zeros((len(offsets), BLOCK + COUNTS[0]), np.uint64)
    out = rows.ravel()
    starts = before - before[np.searchsorted(heads, offsets)][block] + block * rows.shape[1]
    for code in np.unique(codes[heads]):
        chosen = codes[heads] == code
        word, to = words[heads[chosen] + (code == ESCAPE)], starts[chosen]
        mask = np.uint64((1 << int(WIDTHS[code])) - 1)
        for k in range(COUNTS[code]):
            out[to + k] = (word >> np.uint64(k * WIDTHS[code])) & mask
    return rows[:, :BLOCK].ravel()[:n]
