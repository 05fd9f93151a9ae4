"""Repeated substrings of many short strings from merged Burrows-Wheeler transforms.

The strings are dealt into shards, each with its own suffix order and with the
transform's step table: for every suffix, the suffix a few symbols earlier and
the symbols in between.  The shards' orders are merged without sorting
suffixes again.  Starting from the shards one after the other, every round
follows the step table from the present order and moves each entry to the
place of the symbols it stepped over.  Suffixes are then in order of that many
more symbols, while those of one shard never change places.  Marks carried
along tell where neighbours differ so far, which is all that is needed of their
common prefixes.
"""

from __future__ import annotations

import numpy as np

#: Symbols of a shard.
SHARD = 1 << 17


def _ranks(keys: np.ndarray) -> np.ndarray:
    """Place of every key among the different keys."""
    order = np.argsort(keys)
    rank = np.empty(len(keys), dtype=np.int64)
    rank[order] = np.cumsum(np.diff(keys[order], prepend=keys[order[:1]]) != 0)
    return rank


def _heads(symbols: np.ndarray, left: np.ndarray, bits: int, count: int) -> np.ndarray:
    """The first ``count`` symbols of every suffix as one number; 0 fills up after the end."""
    n, out = len(symbols), np.zeros(len(symbols), dtype=np.uint64)
    padded = np.concatenate([symbols, np.zeros(count, symbols.dtype)]).astype(np.uint64)
    for i in range(count):
        out = out << np.uint64(bits) | np.where(left > i, padded[i:i + n], np.uint64(0))
    return out


def _suffix_order(symbols: np.ndarray, left: np.ndarray, bits: int) -> np.ndarray:
    """Order of a shard's suffixes; equal ones stay in string order.  ``left`` counts symbols to the end mark."""
    span = 63 // bits
    rank = _ranks(_heads(symbols, left, bits, span).astype(np.int64))
    while span < left.max(initial=0):
        after = np.zeros(len(symbols), dtype=np.int64)
        after[:max(len(symbols) - span, 0)] = rank[span:] + 1
        rank = _ranks(rank * (len(symbols) + 1) + np.where(left > span, after, 0))
        span *= 2
    return np.argsort(rank, kind="stable")


def equal_prefixes(data: np.ndarray, bounds: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Suffixes of all strings in order of their first ``depth`` bytes.

    ``data`` holds the strings' bytes end to end and ``bounds`` where each
    begins and ends.  Returns positions in ``data`` and, for each, whether its
    first ``depth`` bytes differ from those of the one before.  Only suffixes
    with that many bytes are returned.
    """
    sizes = np.diff(bounds)
    n = len(data) + len(sizes)
    codes = np.zeros(256, dtype=np.uint16)
    used = np.flatnonzero(np.bincount(data, minlength=256))
    codes[used] = np.arange(1, len(used) + 1)
    symbols = np.zeros(n, dtype=np.uint16)  # 0 ends a string
    place = np.arange(len(data)) + np.repeat(np.arange(len(sizes)), sizes)
    symbols[place] = codes[data]
    ends = bounds[1:] + np.arange(len(sizes))
    left = np.repeat(ends, sizes + 1) - np.arange(n) + 1
    bits = max(int(len(used)).bit_length(), 1)
    step = max(k for k in range(1, depth + 1) if depth % k == 0 and (k == 1 or k * bits + n.bit_length() <= 64))

    suffix = []
    start = 0
    while start < n:
        last = max(np.searchsorted(ends, start + SHARD, side="right") - 1, np.searchsorted(ends, start))
        stop = int(ends[last]) + 1
        suffix.append(start + _suffix_order(symbols[start:stop], left[start:stop], bits))
        start = stop
    suffix = np.concatenate(suffix) if suffix else np.zeros(0, np.int64)
    row = np.empty(n, dtype=np.int32)
    row[suffix] = np.arange(n, dtype=np.int32)

    heads = _heads(symbols, left, bits, step)[suffix]
    begins = np.repeat(ends - sizes, sizes + 1)
    earlier = np.where(suffix - step >= begins[suffix], row[np.maximum(suffix - step, 0)], -1).astype(np.int32)
    short = np.flatnonzero(left[suffix] <= step).astype(np.int32)  # no step leads to these
    merged, block = np.arange(n, dtype=np.int32), np.zeros(n, dtype=np.int32)
    width, differs = np.uint64(n.bit_length()), np.ones(n, dtype=bool)
    for _ in range(depth // step):
        reached = earlier[merged]
        on = np.flatnonzero(reached >= 0)
        merged = np.concatenate([short, reached[on]])
        block = np.concatenate([np.zeros(len(short), np.int32), block[on]])
        keys = np.sort(heads[merged] << width | np.arange(n, dtype=np.uint64))
        move = (keys & ((np.uint64(1) << width) - np.uint64(1))).astype(np.int64)
        keys >>= width
        merged, block = merged[move], block[move]
        np.not_equal(keys[1:], keys[:-1], out=differs[1:])
        differs[1:] |= block[1:] != block[:-1]
        block = np.cumsum(differs, dtype=np.int32)

    position = suffix[merged]
    whole = left[position] > depth
    position, block = position[whole], block[whole]
    return position - np.searchsorted(ends, position), np.diff(block, prepend=-1) != 0
