"""A prefix tree of number sets that finds the sets similar to a given one."""

from __future__ import annotations

import numpy as np

MIXED = -1


class Node:
    """A run of numbers that all sets below share, after those of the nodes above."""

    __slots__ = ("run", "kids", "low", "high", "ends", "group")

    def __init__(self, run: np.ndarray, low: int, high: int, group: int):
        self.run, self.low, self.high, self.group = run, low, high, group
        self.kids: dict[int, Node] = {}
        self.ends: list[int] = []


class SetTrie:
    """Links sets with Jaccard similarity of ``percent`` or more, as far as needed to connect them.

    A search walks the tree with the overlap so far, which all sets below a
    node share. It leaves out subtrees whose sets cannot reach the threshold
    with the numbers that remain, and those already connected to the set.
    """

    def __init__(self, sets: list[np.ndarray], percent: int = 80):
        self.percent = percent
        _, codes, counts = np.unique(np.concatenate(sets or [np.zeros(0, int)]), return_inverse=True, return_counts=True)
        order = np.empty(len(counts), np.int64)  # frequent numbers come first, so that similar sets share long paths
        order[np.argsort(-counts, kind="stable")] = np.arange(len(counts))
        bounds = np.cumsum([0, *map(len, sets)])
        self.sets = [np.sort(order[codes[a:b]]) for a, b in zip(bounds[:-1], bounds[1:])]
        self.parent = list(range(len(sets)))
        self.marks = np.zeros(len(counts), bool)
        self.root = Node(np.zeros(0, np.int64), 0, 0, MIXED)

    def find(self, i: int) -> int:
        while self.parent[i] != i:
            self.parent[i] = self.parent[self.parent[i]]
            i = self.parent[i]
        return i

    def links(self) -> list[tuple[int, int]]:
        """Pairs of positions in ``sets`` that are similar; they connect all sets that similar pairs connect."""
        found = []
        for i in sorted(range(len(self.sets)), key=lambda i: len(self.sets[i])):
            if len(self.sets[i]):
                found += self._search(i)
                self._insert(i)
        return found

    def _search(self, i: int) -> list[tuple[int, int]]:
        x, found = self.sets[i], []
        n, share = len(x), self.percent
        self.marks[x] = True
        pending = [(kid, 0, 0) for kid in self.root.kids.values()]
        while pending:
            node, depth, overlap = pending.pop()
            if node.group != MIXED and self.find(node.group) == self.find(i):
                continue
            if (100 + share) * (overlap + min(n - overlap, node.high - depth)) < share * (n + node.low):
                continue
            overlap += int(np.count_nonzero(self.marks[node.run]))
            depth += len(node.run)
            for j in node.ends:
                if (100 + share) * overlap >= share * (n + depth) and self.find(i) != self.find(j):
                    self.parent[self.find(i)] = self.find(j)
                    found.append((i, j))
            if node.kids:
                left = n - int(np.searchsorted(x, node.run[-1], side="right"))
                if (100 + share) * (overlap + min(left, node.high - depth)) >= share * (n + node.low):
                    pending += [(kid, depth, overlap) for kid in node.kids.values()]
        self.marks[x] = False
        return found

    def _insert(self, i: int) -> None:
        x, node, at = self.sets[i], self.root, 0
        n = len(x)
        while at < n:
            kid = node.kids.get(int(x[at]))
            if kid is None:
                kid = node.kids[int(x[at])] = Node(x[at:], n, n, i)
                kid.ends.append(i)
                return
            size = min(len(kid.run), n - at)
            apart = np.flatnonzero(kid.run[:size] != x[at : at + size])
            same = int(apart[0]) if len(apart) else size
            if same < len(kid.run):
                upper = node.kids[int(x[at])] = Node(kid.run[:same], kid.low, kid.high, kid.group)
                kid.run = kid.run[same:]
                upper.kids[int(kid.run[0])] = kid
                kid = upper
            kid.low, kid.high = min(kid.low, n), max(kid.high, n)
            if kid.group != MIXED and self.find(kid.group) != self.find(i):
                kid.group = MIXED
            node, at = kid, at + same
        node.ends.append(i)
