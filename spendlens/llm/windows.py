"""Rolling hashes of fixed-length windows, and the anchors by which equal windows meet.

A window's anchor is the place in it whose short hash is smallest, so equal windows have equal
anchors at equal distances.  Neighbouring windows mostly share one, and such a run of windows
travels as one row, dealt out by the hash of its anchor.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BASE = 0x9E3779B97F4A7C15
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """BASE**i and its inverse modulo 2**64 for i < n; grown by doubling and kept."""
    for k, base in enumerate((BASE, pow(BASE, -1, 1 << 64))):
        while len(_powers[k]) < n:
            have = len(_powers[k])
            _powers[k] = np.concatenate([_powers[k], _powers[k] * np.uint64(pow(base, have, 1 << 64))])
    return _powers[0][:n], _powers[1][:n]


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of hashes, so that any part of them is random."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


class RollingHash:
    """Rabin-Karp hashes (polynomials modulo 2**64) of all windows of a sequence of numbers."""

    def __init__(self, units: np.ndarray):
        self.up, self.down = powers(len(units) + 1)
        self.sums = np.zeros(len(units) + 1, np.uint64)
        np.cumsum(units * self.up[:-1], out=self.sums[1:])

    def windows(self, length: int) -> np.ndarray:
        """The hash of every window of ``length`` units."""
        return mixed((self.sums[length:] - self.sums[:-length]) * self.down[:len(self.sums) - length])

    def spans(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """The hash of each span from ``start`` up to ``end``."""
        return mixed((self.sums[end] - self.sums[start]) * self.down[start])


def anchor_runs(short: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of windows with one anchor: first window, number of windows, place of the anchor.

    ``short`` holds the hash at every place, ``width`` the places in a window.  Of equal hashes
    the leftmost counts.
    """
    low = (short & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(short), dtype=np.uint64)
    reach = 1
    while 2 * reach <= width:
        low = np.minimum(low[:-reach], low[reach:])
        reach *= 2
    if reach < width:
        low = np.minimum(low[:reach - width], low[width - reach:])
    anchor = (low & np.uint64(0xFFFFFFFF)).astype(np.int64)
    first = np.flatnonzero(np.r_[True, anchor[1:] != anchor[:-1]])
    return first, np.diff(np.r_[first, len(anchor)]), anchor[first]


def merged(start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Maximal intervals covered by the intervals [start, end)."""
    order = np.argsort(start, kind="stable")
    start, reach = start[order], np.maximum.accumulate(end[order])
    new = np.flatnonzero(np.r_[len(start) > 0, start[1:] > reach[:-1]][:len(start)])
    return start[new], reach[np.r_[new[1:] - 1, len(start) - 1][:len(new)]]


def later(keys: list[np.ndarray], doc: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Which rows have equal ``keys`` in an earlier place: a smaller ``doc``, or the same one and a smaller ``at``."""
    order = np.lexsort((at, doc, *keys))
    new = np.zeros(len(order), bool)
    new[:1] = True
    for k in keys:
        new[1:] |= k[order][1:] != k[order][:-1]
    first = order[np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))]
    found = np.empty(len(order), bool)
    found[order] = (doc[order] != doc[first]) | (at[order] != at[first])
    return found


def stretches(flag: np.ndarray, row: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First positions and lengths of the stretches of set flags that lie within one row."""
    on = np.flatnonzero(flag)
    new = np.flatnonzero(np.r_[len(on) > 0, (np.diff(on) > 1) | (np.diff(row[on]) != 0)][:len(on)])
    return on[new], np.diff(np.r_[new, len(on)])


def spans_by_document(found: DataFrame) -> DataFrame:
    """(doc_id, spans) from removed spans (doc_id, first, last); last is exclusive."""
    return found.groupBy("doc_id").agg(F.collect_set(F.struct("first", "last")).alias("spans"))


def kept_parts(spans: list[dict] | None, size: int) -> tuple[list[tuple[int, int]], list[tuple[int, int]]]:
    """The maximal removed intervals of a text of ``size`` units, and what lies between them."""
    if not spans:
        return [], [(0, size)]
    first, last = merged(*(np.array([s[k] for s in spans]).clip(0, size) for k in ("first", "last")))
    cut = [(a, b) for a, b in zip(first.tolist(), last.tolist()) if b > a]
    edges = [0, *(e for c in cut for e in c), size]
    return cut, [(a, b) for a, b in zip(edges[::2], edges[1::2]) if b > a]
