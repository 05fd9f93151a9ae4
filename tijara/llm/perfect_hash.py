"""Minimal perfect hashes: every term of a fixed set has a slot of its own, without gaps.

Terms are spread over a bit array about twice as long as their number.  Those
alone on their bit keep it, the others try again on a shorter array.  A term's
slot is the number of set bits before its own.  The terms themselves are stored
by slot, so a term that is not in the set is recognised for certain.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import repeat

import numpy as np
import xxhash


def _places(hashes: np.ndarray, level: int, size: int) -> np.ndarray:
    """Unrelated places for the same hashes at every level."""
    mixed = hashes + np.uint64((level + 1) * 0x9E3779B97F4A7C15 & 0xFFFFFFFFFFFFFFFF)
    mixed = (mixed ^ (mixed >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    return ((mixed ^ (mixed >> np.uint64(29))) % np.uint64(size)).astype(np.int64)


def _hashes(terms: Sequence[bytes], seed: int) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh64_intdigest, terms, repeat(seed)), dtype=np.uint64, count=len(terms))


class PerfectHash:
    """Slots 0 to n - 1 for n different terms."""

    def __init__(self, terms: Sequence[bytes]):
        self.seed = 0
        hashes = _hashes(terms, self.seed)
        while len(np.unique(hashes)) < len(terms):
            self.seed += 1
            hashes = _hashes(terms, self.seed)
        left, order = np.arange(len(terms)), []
        self.slots: list[np.ndarray] = []  # per level and bit the slot, -1 where none
        while len(left):
            size = 2 * len(left) + 1
            place = _places(hashes[left], len(self.slots), size)
            alone = np.bincount(place, minlength=size)[place] == 1
            level = np.full(size, -1, dtype=np.int32)
            winners = left[alone][np.argsort(place[alone])]
            level[np.sort(place[alone])] = np.arange(len(winners)) + sum(map(len, order))
            self.slots.append(level)
            order.append(winners)
            left = left[~alone]
        self.terms = np.empty(len(terms), dtype=object)
        if order:
            self.terms[:] = [terms[i] for i in np.concatenate(order)]

    def __len__(self) -> int:
        return len(self.terms)

    def find(self, terms: Sequence[bytes]) -> np.ndarray:
        """The slot of each term, or -1 for one outside the set."""
        hashes = _hashes(terms, self.seed)
        found = np.full(len(terms), -1, dtype=np.int64)
        left = np.arange(len(terms))
        for number, level in enumerate(self.slots):
            slot = level[_places(hashes[left], number, len(level))]
            found[left] = slot
            left = left[slot < 0]
        asked = np.empty(len(terms), dtype=object)
        asked[:] = terms
        hit = np.flatnonzero(found >= 0)
        found[hit[self.terms[found[hit]] != asked[hit]]] = -1
        return found


class Vocabulary:
    """The hashes of a vocabulary's shards as one range of slots."""

    def __init__(self, shards: Sequence[PerfectHash]):
        self.shards = shards
        self.starts = np.concatenate([[0], np.cumsum([len(s) for s in shards])]).astype(np.int64)

    def __len__(self) -> int:
        return int(self.starts[-1])

    def find(self, terms: Sequence[bytes]) -> np.ndarray:
        if len(self.shards) == 1:
            return self.shards[0].find(terms)
        home = np.array([shard_of(t, len(self.shards)) for t in terms], dtype=np.int64)
        found = np.full(len(terms), -1, dtype=np.int64)
        for number, shard in enumerate(self.shards):
            own = np.flatnonzero(home == number)
            slot = shard.find([terms[i] for i in own])
            found[own] = np.where(slot < 0, -1, slot + self.starts[number])
        return found

    def terms_at(self, slots: np.ndarray) -> list[bytes]:
        home = np.searchsorted(self.starts, slots, side="right") - 1
        return [self.shards[h].terms[s - self.starts[h]] for h, s in zip(home, slots)]


def shard_of(term: bytes, shards: int) -> int:
    return xxhash.xxh32_intdigest(term) % shards
