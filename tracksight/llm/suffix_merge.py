"""Merge sorted suffixes of many texts and read off which of them repeat.

Every input string is the surroundings of one *anchor*, a short passage that
several texts share.  The suffixes that start at the anchor are interleaved by
refinement: all begin in one interval per anchor passage, and each iteration
splits intervals by the next eight bytes, so the iteration in which two
neighbours part is their common prefix.  From there the order moves left as in
a Burrows-Wheeler transform: the suffixes that start one byte earlier are the
same ones, stably sorted by the byte that precedes them.  No suffix is ever
sorted again.
"""

from __future__ import annotations

import numpy as np


def interleave(group: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order of the rows by (group, right bytes), and each one's common prefix with the row before it.

    ``right`` is a byte matrix whose width is a multiple of eight.  The
    prefix is -1 where the group changes.
    """
    n, width = right.shape
    symbols = right.view(">u8").astype(np.uint64)
    order = np.argsort(group, kind="stable")
    split = np.ones(n, bool)
    split[1:] = group[order][1:] != group[order][:-1]
    common = np.where(split, -1, width)
    for step in range(width // 8):
        interval = np.cumsum(split)
        size = np.bincount(interval)
        open_ = np.flatnonzero(size[interval] > 1)
        if not len(open_):
            break
        rows = order[open_]
        inner = np.lexsort((symbols[rows, step], interval[open_]))
        order[open_] = rows[inner]
        word, own = symbols[order[open_], step], interval[open_]
        parted = np.flatnonzero((word[1:] != word[:-1]) & (own[1:] == own[:-1])) + 1
        at = open_[parted]
        differing = (word[parted] ^ word[parted - 1]).astype(">u8").view(np.uint8).reshape(-1, 8) != 0
        common[at] = 8 * step + differing.argmax(axis=1)
        split[at] = True
    return order, common


class RangeMinimum:
    """Smallest value of any range of an array, from minima over powers of two."""

    def __init__(self, values: np.ndarray):
        self.levels = [values.astype(np.int16)]
        while len(self.levels[-1]) > 1 << len(self.levels) - 1:
            last, half = self.levels[-1], 1 << len(self.levels) - 1
            self.levels.append(np.minimum(last[:-half], last[half:]))

    def __call__(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        level = np.frexp((end - start).astype(np.float64))[1] - 1
        out = np.empty(len(start), np.int16)
        for k in np.unique(level):
            at = np.flatnonzero(level == k)
            out[at] = np.minimum(self.levels[k][start[at]], self.levels[k][end[at] - (1 << int(k))])
        return out


def repeated_starts(group: np.ndarray, left: np.ndarray, right: np.ndarray, least: np.ndarray, most: np.ndarray,
                    reach: int) -> np.ndarray:
    """Which suffixes repeat for ``reach`` bytes besides the anchor passage.

    ``left`` holds the bytes before each anchor, nearest first, and ``right``
    those after its passage.  Row i has suffixes that start ``least[i]`` to
    ``most[i]`` bytes before the anchor.  Returns a flag for each row and
    distance: another row of the group has the same bytes from there on.
    """
    order, common = interleave(group, right)
    shared = RangeMinimum(common)
    place = np.arange(len(order))  # of each entry of ``order`` in the merged order of the anchors
    interval = np.cumsum(common < 0)
    out = np.zeros((len(order), reach + 1), bool)
    for distance in range(int(most.max(initial=-1)) + 1):
        if distance:
            symbol = left[order, distance - 1]
            moved = np.argsort(symbol, kind="stable")
            order, place, interval, symbol = order[moved], place[moved], interval[moved], symbol[moved]
            new = np.ones(len(order), bool)
            new[1:] = (symbol[1:] != symbol[:-1]) | (interval[1:] != interval[:-1])
            interval = np.cumsum(new)
        # A suffix alone in its interval stays alone further left.
        alive = (np.bincount(interval)[interval] > 1) & (most[order] >= distance)
        order, place, interval = order[alive], place[alive], interval[alive]
        if not len(order):
            break
        here = np.flatnonzero(least[order] <= distance)
        pair = np.flatnonzero(interval[here][1:] == interval[here][:-1])
        first, second = here[pair], here[pair + 1]
        same = shared(place[first] + 1, place[second] + 1) >= reach - distance
        out[order[first[same]], distance] = True
        out[order[second[same]], distance] = True
    return out
