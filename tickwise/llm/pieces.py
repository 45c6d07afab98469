"""Cutting of texts for byte-level BPE, and reuse of what was encoded before.

Byte-level BPE encodes each match of a split pattern alone. A text may be cut in
front of any run of white space without changing those matches, so most words
can be looked up together with their leading space once a task has seen them.
"""

from __future__ import annotations

import re
from collections.abc import Callable

import regex

# The split pattern of the byte-level vocabularies.
PATTERN = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
SPACE = "\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000"
UNITS = re.compile(f"[{SPACE}]*[^{SPACE}]+|[{SPACE}]+")
ADJACENT = re.compile(r"\s\s")
CACHE_BYTES = 16 << 20


def cut_units(text: str) -> list[str]:
    """Keys of the parts of a text that can be encoded alone.

    A key that starts with two line breaks stands for the rest of it, one that
    starts with a line break for itself, and any other for a space and itself.
    Such keys can't be mistaken: a text with adjacent white space takes the slower way.
    """
    if ADJACENT.search(text):
        return ["\n\n" + unit for unit in UNITS.findall(text)]
    units = text.replace("\n", " \n").split(" ")
    units[0] = "\n\n" + units[0]
    return units


def _spelled(key: str) -> str:
    return key[2:] if key.startswith("\n\n") else key if key.startswith("\n") else " " + key


def _keys(unit: str) -> list[str]:
    """Keys of the matches of the pattern in a unit, themselves units."""
    return [piece[1:] if piece[0] == " " and piece[1:2] != "\n" else "\n\n" + piece
            for piece in PATTERN.findall(_spelled(unit))]


class CachedEncoder:
    """Encodes texts to little-endian 32-bit ids; ``encode`` gets matches of the pattern that are new.

    Units are remembered in two generations of about ``cache_bytes`` each. When the
    young one is full it becomes the old one, and what is still in use moves on.
    """

    def __init__(self, encode: Callable[[list[str]], list[bytes]], cache_bytes: int = CACHE_BYTES):
        self.encode = encode
        self.cache_bytes = cache_bytes
        self.units: dict[str, bytes] = {}
        self.old: dict[str, bytes] = {}
        self.size = 0

    def __call__(self, texts: list[str]) -> list[bytes]:
        if self.size > self.cache_bytes:
            self.units, self.old, self.size = {}, self.units, 0
        cut = [cut_units(text) for text in texts]
        self._learn(set().union(*cut).difference(self.units))
        unit = self.units.__getitem__
        return [b"".join(map(unit, own)) for own in cut]

    def _learn(self, new: set[str]) -> None:
        units, old = self.units, self.old
        before = len(units)
        known = new & old.keys()
        units.update(zip(known, map(old.__getitem__, known), strict=True))
        # Most are a space and letters, which the pattern matches whole.
        fresh = [key for key in new - known if key.isalpha()]
        units.update(zip(fresh, self.encode([" " + key for key in fresh]), strict=True))
        parts = {key: _keys(key) for key in new if key not in units}
        fresh = list({part for own in parts.values() for part in own if part not in units})
        units.update(zip(fresh, self.encode([_spelled(key) for key in fresh]), strict=True))
        units.update([(key, b"".join([units[part] for part in own])) for key, own in parts.items() if own != [key]])
        self.size += 170 * (len(units) - before) + sum(len(key) for key in new if len(key) > 20)
