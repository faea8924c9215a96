"""A BK-tree over Hamming distance. See Burkhard and Keller, "Some approaches to best-match file
searching" (1973)."""

from __future__ import annotations

from collections.abc import Iterator, Sequence


def build_parent_indices(values: Sequence[int]) -> list[int]:
    """Insert distinct, unsigned ``values`` in order and return parent indices (-1 for the root)."""
    parents, child_by_edge = [-1], {}
    for index, value in enumerate(values[1:], 1):
        node = parent = 0
        while node != index:
            parent = node
            node = child_by_edge.setdefault(
                (parent, (value ^ values[parent]).bit_count()), index
            )
        parents.append(parent)
    return parents


class BKTree:
    """A BK-tree built from ``build_parent_indices``, with children keyed by distance to parent."""

    def __init__(self, values: Sequence[int], parents: Sequence[int]):
        nodes = [(value, {}) for value in values]
        for node, parent in zip(nodes[1:], parents[1:]):
            parent_value, children = nodes[parent]
            children[(node[0] ^ parent_value).bit_count()] = node
        self._root = nodes[0]

    def within(self, query: int, radius: int) -> Iterator[int]:
        """Yield the values within Hamming distance ``radius`` of ``query``.

        All values below a node's edge ``e`` are at distance ``e`` from that node. By the triangle
        inequality, only edges within ``radius`` of the query's distance to it can lead to a match.
        """
        stack = [self._root]
        while stack:
            value, children = stack.pop()
            distance = (query ^ value).bit_count()
            if distance <= radius:
                yield value
            if children:
                stack += [
                    child
                    for edge, child in children.items()
                    if abs(edge - distance) <= radius
                ]
