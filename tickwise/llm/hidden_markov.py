"""A hidden Markov model over sequences of symbols, for many sequences at once.

Sequences are laid out step by step: first the first symbol of each, then the second
of those that have one, and so on, the longest sequence first. One step of the
recursion is then a single product of matrices for all sequences that still run.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class Model:
    start: np.ndarray
    moves: np.ndarray
    symbols: np.ndarray  # one row for each symbol, one column for each state

    def astype(self, kind: type) -> Model:
        return Model(*(x.astype(kind) for x in (self.start, self.moves, self.symbols)))


@dataclass
class Counts:
    """Expected starts, moves and symbols of the states: what one round of training adds up."""

    start: np.ndarray
    moves: np.ndarray
    symbols: np.ndarray

    @classmethod
    def none(cls, states: int, symbols: int) -> Counts:
        return cls(np.zeros(states), np.zeros((states, states)), np.zeros((symbols, states)))


class Steps:
    """Sequences laid out step by step; ``lengths`` are all at least 1."""

    def __init__(self, symbols: np.ndarray, lengths: np.ndarray):
        self.order = np.argsort(-lengths, kind="stable")
        rank = np.empty_like(self.order)
        rank[self.order] = np.arange(len(lengths))
        self.running = len(lengths) - np.searchsorted(np.sort(lengths), np.arange(lengths.max()), "right")
        self.offsets = np.append(0, np.cumsum(self.running))
        step = np.arange(len(symbols)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
        place = self.offsets[step] + np.repeat(rank, lengths)
        self.symbols = np.empty_like(symbols)
        self.symbols[place] = symbols

    def forward(self, model: Model) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Chances of the symbols, chances of the states given all symbols so far, and each step's scale.

        The scale is the chance of a symbol given those before it, so their product is the sequence's.
        """
        given = model.symbols[self.symbols]
        states, scale = np.empty_like(given), np.empty((len(given), 1), given.dtype)
        at = 0
        for t, n in enumerate(self.running.tolist()):
            now = states[at:at + n]
            if t:
                np.matmul(states[before:before + n], model.moves, out=now)
            else:
                now[:] = model.start
            now *= given[at:at + n]
            total = scale[at:at + n]
            np.add.reduce(now, axis=1, keepdims=True, out=total)
            now /= total
            before, at = at, at + n
        return given, states, scale

    def log10_likelihood(self, model: Model) -> np.ndarray:
        """Log10 of each sequence's probability, in the order in which they were given."""
        logs = np.log10(self.forward(model)[2][:, 0])
        own = np.arange(len(logs)) - np.repeat(self.offsets[:-1], self.running)
        return np.bincount(self.order[own], logs, len(self.order))

    def expect(self, model: Model, counts: Counts) -> None:
        """Add the expected counts of these sequences under a model."""
        given, states, scale = self.forward(model)
        given /= scale
        rest = np.ones_like(given)
        moves, steps = np.ascontiguousarray(model.moves.T), self.running.tolist()
        after, at = None, len(given)
        for n in reversed(steps):
            at -= n
            if after is not None:
                np.matmul(given[after[0]:after[0] + after[1]], moves, out=rest[at:at + after[1]])
            given[at:at + n] *= rest[at:at + n]
            after = at, n
        later = np.arange(self.running[0], len(given))
        earlier = later - np.repeat(self.running[:-1], self.running[1:])
        counts.moves += model.moves * (states[earlier].T @ given[later])
        states *= rest
        counts.start += states[:self.running[0]].sum(axis=0)
        by_symbol = np.argsort(self.symbols, kind="stable")
        found, firsts = np.unique(self.symbols[by_symbol], return_index=True)
        counts.symbols[found] += np.add.reduceat(states[by_symbol], firsts, axis=0, dtype=np.float64)


def first_model(shares: np.ndarray, states: int, stay: float, seed: int) -> Model:
    """States that each prefer some symbols at random and mostly stay as they are."""
    liking = np.exp(np.random.default_rng(seed).standard_normal((len(shares), states)))
    symbols = shares[:, None] * liking
    moves = np.full((states, states), (1 - stay) / max(states - 1, 1))
    np.fill_diagonal(moves, stay if states > 1 else 1)
    return Model(np.full(states, 1 / states), moves, symbols / symbols.sum(axis=0))


def fitted(counts: Counts, shares: np.ndarray, weight: float) -> Model:
    """The model that the counts make likeliest; each state also counts ``weight`` symbols of average text."""
    symbols = counts.symbols + weight * shares[:, None]
    moves = counts.moves + 1
    start = counts.start + 1
    return Model(start / start.sum(), moves / moves.sum(axis=1, keepdims=True), symbols / symbols.sum(axis=0))
