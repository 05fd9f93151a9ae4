"""Linear-chain conditional random fields for many short or a few very long sequences.

Sequences are laid end to end with a mark where each begins, and the whole
chain is cut into lanes of equal length that advance side by side, so the cost
does not depend on how positions are spread over sequences.  A first pass
finds how every lane maps the state before it to the state at its end; with
that, each lane knows what reaches it from both sides and the
forward-backward marginals are exact.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from typing import Protocol, TypeVar

import numpy as np

LANE = 128
Part = TypeVar("Part")


class Design(Protocol):
    """Features of a chain's positions; ``width`` is their number."""

    width: int

    def scores(self, weights: np.ndarray) -> np.ndarray: ...

    def gradient(self, delta: np.ndarray) -> np.ndarray: ...


@dataclass
class DenseDesign:
    """One row of feature values per position."""

    values: np.ndarray

    @property
    def width(self) -> int:
        return self.values.shape[1]

    def scores(self, weights: np.ndarray) -> np.ndarray:
        return self.values @ weights.astype(self.values.dtype)  # else all values would be copied as doubles

    def gradient(self, delta: np.ndarray) -> np.ndarray:
        return self.values.T @ delta


@dataclass
class SetDesign:
    """Positions that show one of a few kinds, each with a set of features.

    ``features`` holds the sets end to end, ``starts`` where each begins (none
    is empty) and ``kinds`` the kind of every position.
    """

    features: np.ndarray
    starts: np.ndarray
    kinds: np.ndarray
    width: int

    def kind_scores(self, weights: np.ndarray) -> np.ndarray:
        if not len(self.starts):
            return np.zeros((0, weights.shape[1]), dtype=weights.dtype)
        return np.add.reduceat(weights[self.features], self.starts, axis=0)

    def scores(self, weights: np.ndarray) -> np.ndarray:
        return self.kind_scores(weights)[self.kinds]

    def gradient(self, delta: np.ndarray) -> np.ndarray:
        owner = np.repeat(np.arange(len(self.starts)), np.diff(self.starts, append=len(self.features)))
        by_kind = [np.bincount(self.kinds, weights=d, minlength=len(self.starts)) for d in delta.T]
        return np.stack([np.bincount(self.features, weights=k[owner], minlength=self.width) for k in by_kind], axis=1)


@dataclass
class Chain:
    """Weights of features (one column per label), of label pairs and of first labels."""

    weights: np.ndarray
    pairs: np.ndarray
    first: np.ndarray

    def marginals(self, scores: np.ndarray, begins: np.ndarray) -> np.ndarray:
        """Probability of every label at every position; ``begins`` marks the starts of sequences."""
        return _forward_backward(scores, begins, self.pairs, self.first)[0]

    def long_marginals(self, parts: Sequence[Part], scores: Callable[[Part], np.ndarray]) -> Iterator[np.ndarray]:
        """Exact marginals of one very long sequence, given and returned in parts.

        What later parts say about a part's last label is found from the end
        backwards, what earlier ones say about its first label on the way
        forwards.  ``scores`` is called twice for a part, so that only one part
        is held at a time.  No part is empty.
        """
        step = np.exp(self.pairs)
        after = [np.ones(len(self.first))]
        for part in reversed(parts[1:]):
            start = self._part(scores(part), np.zeros_like(self.first), after[-1])[0]
            after.append(step @ start)
        first = self.first
        for part in parts:
            behind = after.pop()
            found = self._part(scores(part), first, behind)
            yield found
            reached = found[-1] / behind
            first = np.log(reached / reached.sum() @ step)

    def _part(self, scores: np.ndarray, first: np.ndarray, behind: np.ndarray) -> np.ndarray:
        begins = np.zeros(len(scores), dtype=bool)
        begins[0] = True
        scores = np.concatenate([scores[:-1], scores[-1:] + np.log(behind)])
        return _forward_backward(scores, begins, self.pairs, first)[0]

    def best_path(self, scores: Sequence[Sequence[float]]) -> list[int]:
        """Most probable labels of one sequence (Viterbi).  Plain numbers are fastest for short ones."""
        if not len(scores):
            return []
        labels, into = range(len(self.first)), self.pairs.T.tolist()
        total, back = [a + b for a, b in zip(self.first.tolist(), scores[0])], []
        for here in scores[1:]:
            ways = [[t + p for t, p in zip(total, into[j])] for j in labels]
            total = [max(w) for w in ways]
            back.append([w.index(t) for w, t in zip(ways, total)])
            total = [t + h for t, h in zip(total, here)]
        path = [total.index(max(total))]
        for b in reversed(back):
            path.append(b[path[-1]])
        return path[::-1]


def _forward_backward(scores: np.ndarray, begins: np.ndarray, pairs: np.ndarray, first: np.ndarray,
                      count_pairs: bool = False) -> tuple[np.ndarray, np.ndarray | None]:
    n, labels = scores.shape
    if not n:
        return scores.astype(np.float32), np.zeros((labels, labels))
    lanes = -(-n // LANE)
    e = np.ones((lanes * LANE, labels), dtype=np.float32)
    e[:n] = np.exp(scores - scores.max(axis=1, keepdims=True))
    e = np.ascontiguousarray(e.reshape(lanes, LANE, labels).transpose(1, 0, 2))
    begin = np.ones(lanes * LANE, dtype=bool)
    begin[:n] = begins
    begin[0] = True
    starts = [np.nonzero(b)[0] for b in begin.reshape(lanes, LANE).T]
    a, s = np.exp(pairs).astype(np.float32), np.exp(first).astype(np.float32)

    through = np.tile(np.eye(labels, dtype=np.float32), (lanes, 1, 1))
    for t in range(LANE):
        # A sequence that begins here forgets the state, but not how likely the one before was.
        ended = through[starts[t]].sum(axis=2, keepdims=True)
        through = (through.reshape(-1, labels) @ a).reshape(lanes, labels, labels)
        through[starts[t]] = ended * s
        through *= e[t][:, None, :]
        if t % 4 == 3:
            through /= through.max(axis=(1, 2), keepdims=True)
    before, after = np.ones((lanes, labels), np.float32), np.ones((lanes, labels), np.float32)
    for k in range(1, lanes):
        v = before[k - 1] @ through[k - 1]
        before[k] = v / v.sum()
    for k in range(lanes - 1, 0, -1):
        v = through[k] @ after[k]
        after[k - 1] = v / v.sum()

    forward, v = np.empty_like(e), before
    for t in range(LANE):
        v = v @ a
        v[starts[t]] = s
        v *= e[t]
        v /= v.sum(axis=1, keepdims=True)
        forward[t] = v
    totals, v = np.zeros((labels, labels)), after
    for t in range(LANE - 1, -1, -1):
        behind = e[t] * v
        if count_pairs:
            both = (forward[t - 1] if t else before)[:, :, None] * a * behind[:, None, :]
            both /= both.sum(axis=(1, 2), keepdims=True)
            both[starts[t]] = 0
            totals += both.sum(axis=0)
        forward[t] *= v
        v = behind @ a.T
        v[starts[t]] = 1
        v /= v.sum(axis=1, keepdims=True)
    out = forward.transpose(1, 0, 2).reshape(-1, labels)[:n]
    return out / out.sum(axis=1, keepdims=True), totals


def fit(design: Design, labels: np.ndarray, begins: np.ndarray, label_count: int, rounds: int = 60,
        rate: float = 0.1, decay: float = 1e-6) -> Chain:
    """Maximise the conditional likelihood of ``labels`` by gradient steps with adapted sizes (Adam)."""
    n = len(labels)
    gold = np.eye(label_count, dtype=np.float32)[labels]
    inner = np.nonzero(~begins[1:])[0]
    gold_pairs = np.zeros((label_count, label_count))
    np.add.at(gold_pairs, (labels[inner], labels[inner + 1]), 1)
    values = [np.zeros((design.width, label_count)), np.zeros((label_count, label_count)), np.zeros(label_count)]
    speed, size = [np.zeros_like(v) for v in values], [np.zeros_like(v) for v in values]
    for step in range(1, rounds + 1):
        found, found_pairs = _forward_backward(design.scores(values[0]), begins, values[1], values[2], count_pairs=True)
        delta = gold - found
        slopes = [design.gradient(delta) / n, (gold_pairs - found_pairs) / n, delta[begins].sum(axis=0) / n]
        for v, g, m, q in zip(values, slopes, speed, size):
            g = g - decay * v
            m += 0.1 * (g - m)
            q += 0.01 * (g * g - q)
            v += rate * (m / (1 - 0.9 ** step)) / (np.sqrt(q / (1 - 0.99 ** step)) + 1e-8)
    return Chain(values[0].astype(np.float32), values[1].astype(np.float32), values[2].astype(np.float32))
