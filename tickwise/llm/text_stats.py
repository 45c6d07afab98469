"""Counts that describe a text: characters by class, words, repeated lines and repeated runs of words."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from tickwise.llm.words import Slice, cover, hash_windows

CLASSES = ("lower", "upper", "digit", "symbol", "mark", "line_break", "space", "other")
SYMBOLS = b"#*$%&|<>"
REPEAT_WIDTH = 8


def _class_of(byte: int) -> int:
    name = ("" if 128 <= byte < 192 else "other" if byte >= 192 or byte < 9 or 13 < byte < 32 or byte == 127
            else "lower" if 97 <= byte <= 122 else "upper" if 65 <= byte <= 90 else "digit" if 48 <= byte <= 57
            else "symbol" if byte in SYMBOLS else "line_break" if byte == 10
            else "space" if byte in b" \t\v\f\r" else "mark")
    return CLASSES.index(name) if name else len(CLASSES)


# Continuation bytes of a character have a class of their own, which is then left out.
CLASS_OF = np.array([_class_of(b) for b in range(256)], np.int64)


@dataclass
class TextStats:
    """One entry for each document of a slice; ``classes`` has a column for each of CLASSES."""

    n_words: np.ndarray
    word_chars: np.ndarray
    n_symbols: np.ndarray
    n_dup_lines: np.ndarray
    n_repeat_words: np.ndarray
    n_lines: np.ndarray
    classes: np.ndarray


def describe(part: Slice, texts: list[bytes]) -> TextStats:
    """Counts for the documents of a slice; ``texts`` are theirs."""
    n, width = len(texts), len(CLASSES) + 1
    data = np.frombuffer(b"".join(texts), np.uint8)
    doc = np.repeat(np.arange(n) * width, [len(t) for t in texts])
    classes = np.bincount(doc + CLASS_OF[data], minlength=n * width).reshape(n, width)[:, :-1]
    lines = [[x for x in t.split(b"\n") if x and not x.isspace()] for t in texts]
    n_lines = np.array([len(x) for x in lines], np.int64)
    blank = classes[:, CLASSES.index("space")] + classes[:, CLASSES.index("line_break")]
    return TextStats(part.lengths, classes.sum(axis=1) - blank, classes[:, CLASSES.index("symbol")],
                     n_lines - np.array([len(set(x)) for x in lines], np.int64), _repeated_words(part),
                     n_lines, classes)


def _repeated_words(part: Slice) -> np.ndarray:
    """Words of each document inside runs of REPEAT_WIDTH words that it holds twice or more."""
    hashes = hash_windows(part.hashes, REPEAT_WIDTH)
    at = np.flatnonzero(part.left[:len(hashes)] >= REPEAT_WIDTH)
    doc = np.repeat(np.arange(len(part.lengths)), part.lengths)[at].astype(np.uint64)
    keys = hashes[at] ^ (doc + np.uint64(1)) * np.uint64(0xA24BAED4963EE407)
    order = np.argsort(keys)
    same = keys[order[1:]] == keys[order[:-1]]
    repeated = at[order[np.append(same, False) | np.append(False, same)]] if len(at) else at
    return part.per_document(cover(repeated, repeated + REPEAT_WIDTH, len(part.words)))
