"""A prefix tree of sets, searched for those similar to another set."""

from __future__ import annotations

import numpy as np


class _Node:
    __slots__ = ("edge", "depth", "children", "members", "low", "high", "group")

    def __init__(self, edge: np.ndarray, depth: int, size: int, group: int):
        self.edge = edge              # elements from the parent's end to this node's
        self.depth = depth            # elements from the root to the end of the edge
        self.children: dict[int, _Node] = {}
        self.members: list[int] = []  # sets that end here
        self.low = self.high = size   # sizes of the sets below
        self.group = group            # the group that all sets below are in, or -1


def similar_pairs(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that join every two sets whose Jaccard similarity is ``percent`` or more.

    Sets are arrays of distinct hashes.  The result holds enough of the similar
    pairs to connect the same sets as all of them would: a pair already connected
    through others may be missing.  Elements are ordered by how many sets hold
    them, so similar sets share long paths from the root and the overlap with a
    path is counted once for all of them.  A subtree is left as soon as the
    elements that remain cannot reach the overlap needed, or when all its sets
    are connected to the one searched for.
    """
    if not sets:
        return []
    values, places, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    rank = np.empty(len(values), np.int64)
    rank[np.lexsort((values, -counts))] = np.arange(len(values))
    ranks = np.split(rank[places], np.cumsum([len(s) for s in sets])[:-1])

    root = _Node(np.zeros(0, np.int64), 0, 0, -1)
    parent = list(range(len(sets)))
    held = np.zeros(len(values), bool)
    links = []

    def group_of(i: int) -> int:
        while parent[i] != i:
            parent[i] = parent[parent[i]]
            i = parent[i]
        return i

    for x in np.argsort([len(s) for s in sets], kind="stable").tolist():
        own = np.sort(ranks[x])
        size = len(own)
        if not size:
            continue
        held[own] = True
        open_nodes = [(child, 0) for child in root.children.values()]
        while open_nodes:
            node, overlap = open_nodes.pop()
            if node.group >= 0 and group_of(node.group) == group_of(x):
                continue
            overlap += int(np.count_nonzero(held[node.edge]))
            left = size - int(np.searchsorted(own, node.edge[-1], "right"))
            most = overlap + min(left, node.high - node.depth)
            if most * (100 + percent) < percent * (size + node.low):
                continue
            for y in node.members:
                if overlap * (100 + percent) >= percent * (size + node.depth) and group_of(x) != group_of(y):
                    links.append((x, y))
                    parent[group_of(x)] = group_of(y)
            open_nodes.extend((child, overlap) for child in node.children.values())
        held[own] = False
        _insert(root, own, x, group_of)
    return links


def _insert(root: _Node, own: np.ndarray, x: int, group_of) -> None:
    node, at = root, 0
    while at < len(own):
        child = node.children.get(int(own[at]))
        if child is None:
            child = _Node(own[at:], len(own), len(own), x)
            node.children[int(own[at])] = child
            node = child
            break
        n = min(len(child.edge), len(own) - at)
        differ = np.flatnonzero(child.edge[:n] != own[at:at + n])
        same = int(differ[0]) if len(differ) else n
        if same < len(child.edge):              # split the edge where the paths part
            upper = _Node(child.edge[:same], child.depth - len(child.edge) + same, child.low, child.group)
            upper.high = child.high
            child.edge = child.edge[same:]
            upper.children[int(child.edge[0])] = child
            node.children[int(own[at])] = upper
            child = upper
        child.low, child.high = min(child.low, len(own)), max(child.high, len(own))
        if child.group >= 0 and group_of(child.group) != group_of(x):
            child.group = -1
        node, at = child, at + same
    node.members.append(x)
