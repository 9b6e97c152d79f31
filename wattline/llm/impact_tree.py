"""A grid of term impacts as a compressed quadtree, searched for the best columns of a query.

Rows are terms and columns are documents.  A node covers a square of the grid and
holds the largest impact in it; empty squares have no node.  The nodes lie in one
array, level by level, with the children of each next to each other, so a node
needs only the place of its first child and which of the four exist.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

#: Children of a node before quadrant q, for each set of existing ones.
_BEFORE = np.array([[(mask & ((1 << q) - 1)).bit_count() for q in range(4)] for mask in range(16)], np.int64)
#: Nodes looked at together.
_AT_ONCE = 1 << 15


class ImpactTree(NamedTuple):
    height: int
    largest: np.ndarray     # int64, the largest impact below each node; the root comes first
    exists: np.ndarray      # which of the four children exist, one bit each
    first: np.ndarray       # where the first of them is


def _spread(x: np.ndarray) -> np.ndarray:
    """Put a zero bit before each of the 32 low bits."""
    for shift, mask in ((16, 0x0000FFFF0000FFFF), (8, 0x00FF00FF00FF00FF), (4, 0x0F0F0F0F0F0F0F0F),
                        (2, 0x3333333333333333), (1, 0x5555555555555555)):
        x = (x | (x << shift)) & mask
    return x


def build(rows: np.ndarray, columns: np.ndarray, impacts: np.ndarray) -> ImpactTree:
    """The tree of the given cells, each with a row, a column and a positive impact."""
    height = int(max(rows.max(), columns.max())).bit_length()
    places = (_spread(rows.astype(np.int64)) << 1) | _spread(columns.astype(np.int64))
    order = np.argsort(places)
    places, largest = places[order], impacts[order]
    nothing = np.zeros(len(places), np.int64)
    levels = [(largest, nothing, nothing)]
    for _ in range(height):
        starts = np.flatnonzero(np.append(True, np.diff(places >> 2) != 0))
        exists = np.bitwise_or.reduceat(1 << (places & 3), starts)
        largest = np.maximum.reduceat(largest, starts)
        places = places[starts] >> 2
        levels.append((largest, exists, starts))
    levels.reverse()
    below = np.cumsum([len(level[0]) for level in levels])
    first = np.concatenate([level[2] + start for level, start in zip(levels, below, strict=True)])
    return ImpactTree(height, np.concatenate([level[0] for level in levels]),
                      np.concatenate([level[1] for level in levels]), first)


def best_columns(tree: ImpactTree, rows: np.ndarray, times: np.ndarray, count: int,
                 least: int = 1) -> tuple[np.ndarray, np.ndarray]:
    """Columns with the highest sums of impacts in ``rows``, and these sums.

    An impact counts as often as ``times`` says.  The result holds every column whose sum is
    ``least`` or more and not below the ``count``-th highest, so all that tie with it are there.

    All rows go down together, a range of columns at a time.  The largest impacts of the nodes
    where they meet the range bound every sum in it.  The ranges with the highest bounds are
    split first, and those that cannot reach the best sums found are never entered.
    """
    node = np.zeros((1, len(rows)), np.int64)
    bound = (tree.largest[node] * times).sum(1)
    level, column = np.full(1, tree.height), np.zeros(1, np.int64)
    columns, sums = np.zeros(0, np.int64), np.zeros(0, np.int64)
    at_once = max(1, _AT_ONCE // len(rows))
    while len(bound):
        if len(bound) > at_once:
            order = np.argpartition(-bound, at_once)
            now, later = order[:at_once], order[at_once:]
        else:
            now, later = np.arange(len(bound)), np.zeros(0, np.int64)
        done = level[now] == 0
        if done.any():
            columns = np.append(columns, column[now[done]])
            sums = np.append(sums, bound[now[done]])
            if len(sums) >= count:
                least = max(least, int(np.partition(sums, -count)[-count]))
                columns, sums = columns[sums >= least], sums[sums >= least]
        parts = [(bound[later], level[later], column[later], node[later])]
        now = now[~done]
        if len(now):
            own, down = node[now], level[now] - 1
            exists, lower = tree.exists[own], ((rows >> down[:, None]) & 1) << 1
            for half in (0, 1):
                quadrant = lower | half
                there = (own >= 0) & ((exists >> quadrant) & 1 > 0)
                child = np.where(there, tree.first[own] + _BEFORE[exists, quadrant], -1)
                most = (np.where(there, tree.largest[child], 0) * times).sum(1)
                parts.append((most, down, column[now] * 2 + half, child))
        bound, level, column, node = (np.concatenate(p) for p in zip(*parts, strict=True))
        open_ranges = bound >= least
        bound, level, column, node = bound[open_ranges], level[open_ranges], column[open_ranges], node[open_ranges]
    return columns, sums
