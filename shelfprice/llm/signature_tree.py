"""Signature trees and dual-tree traversal for set similarity search within one task.

Each node stores the bitwise OR of its sets' token bitmaps and bounds on their sizes. The
intersection of two nodes' bitmaps is an upper bound on the overlap of any pair of their sets, so
one test can prune all those pairs. Every token shared by at least two sets has its own bit, so the
test is exact between leaves.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np


@dataclass(slots=True, eq=False)
class Node:
    """A subtree's combined ``bitmap``, ``smallest`` set size and ``largest`` possible overlap.

    ``label`` is the label of the first set. ``united`` is true once all sets in the subtree are
    known to be in the same connected component.
    """

    bitmap: int
    smallest: int
    largest: int
    label: int
    united: bool = True
    children: tuple["Node", ...] = ()


def build_leaves(
    tokens: np.ndarray, offsets: np.ndarray, sizes: list[int], labels: list[int]
) -> list[Node]:
    """Build one leaf per set. ``tokens`` may omit tokens that occur in only one set."""
    _, token_ids, counts = np.unique(tokens, return_inverse=True, return_counts=True)
    bit_positions = np.where(counts > 1, np.cumsum(counts > 1), 0)[token_ids]
    nodes = []
    width = bit_positions.max(initial=0) + 1
    for set_positions, size, label in zip(
        np.split(bit_positions, offsets[1:-1]), sizes, labels
    ):
        bits = np.zeros(width, bool)
        bits[set_positions] = True
        bitmap = int.from_bytes(np.packbits(bits[1:]).tobytes(), "big")
        nodes.append(Node(bitmap, size, bitmap.bit_count(), label))
    return nodes


def build_tree(nodes: list[Node]) -> Node:
    """Build a balanced tree from leaves. Similar leaves should be adjacent in ``nodes``."""
    if len(nodes) == 1:
        return nodes[0]
    left = build_tree(nodes[: len(nodes) // 2])
    right = build_tree(nodes[len(nodes) // 2 :])
    size_bounds = min(left.smallest, right.smallest), max(left.largest, right.largest)
    return Node(
        left.bitmap | right.bitmap, *size_bounds, left.label, False, (left, right)
    )


def may_link(one: Node, other: Node, percent: int) -> bool:
    """Return whether the upper bound on Jaccard similarity is at least ``percent``."""
    overlap = min((one.bitmap & other.bitmap).bit_count(), one.largest, other.largest)
    union = max(one.smallest, overlap) + max(other.smallest, overlap) - overlap
    return 100 * overlap >= percent * union


class Traversal:
    """Finds a spanning forest of the similarity graph, tracking labels with union-find.

    Node pairs are pruned if they cannot meet the threshold or are already connected, so a cluster
    of near duplicates costs about one test per member.
    """

    def __init__(self, percent: int) -> None:
        self._percent, self._parents = percent, {}

    def _root(self, label: int) -> int:
        while (parent := self._parents.get(label, label)) != label:
            self._parents[label] = label = self._parents.get(parent, parent)
        return label

    def _connected(self, one: Node, other: Node) -> bool:
        same_root = self._root(one.label) == self._root(other.label)
        return same_root and self._is_united(one) and self._is_united(other)

    def _is_united(self, node: Node) -> bool:
        node.united = node.united or self._connected(*node.children)
        return node.united

    def between(self, one: Node, other: Node) -> Iterator[tuple[int, int]]:
        """Yield new edges between the labels of two subtrees."""
        if self._connected(one, other) or not may_link(one, other, self._percent):
            return
        if not (one.children or other.children):
            self._parents[self._root(other.label)] = self._root(one.label)
            yield one.label, other.label
            return
        for child in one.children or (one,):
            for other_child in other.children or (other,):
                yield from self.between(child, other_child)

    def within(self, node: Node) -> Iterator[tuple[int, int]]:
        """Yield new edges among the labels of one subtree."""
        for child in node.children:
            yield from self.within(child)
        if node.children:
            yield from self.between(*node.children)
