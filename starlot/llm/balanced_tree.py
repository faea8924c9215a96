"""An ordered set backed by an AVL tree, with O(log n) insertion and lower-bound removal."""

from __future__ import annotations

from typing import Any, NamedTuple


class _Node(NamedTuple):
    left: _Node | None
    key: Any
    right: _Node | None
    height: int


class BalancedTree:
    def __init__(self) -> None:
        self._root: _Node | None = None

    @property
    def height(self) -> int:
        return _height(self._root)

    def add(self, key: Any) -> None:
        self._root = _add(self._root, key)

    def pop_at_least(self, lower_bound: Any) -> Any | None:
        """Remove and return the smallest key >= ``lower_bound``, or ``None`` if there is none."""
        key, self._root = _pop_at_least(self._root, lower_bound)
        return key


def _add(node: _Node | None, key: Any) -> _Node:
    if node is None:
        return _make_node(None, key, None)
    if key < node.key:
        return _rebalance(_add(node.left, key), node.key, node.right)
    return _rebalance(node.left, node.key, _add(node.right, key))


def _pop_at_least(
    node: _Node | None, lower_bound: Any
) -> tuple[Any | None, _Node | None]:
    if node is None:
        return None, None
    if node.key < lower_bound:
        key, right = _pop_at_least(node.right, lower_bound)
        return key, _rebalance(node.left, node.key, right)
    key, left = _pop_at_least(node.left, lower_bound)
    if key is not None:
        return key, _rebalance(left, node.key, node.right)
    successor, right = _pop_at_least(node.right, lower_bound)
    return node.key, left if successor is None else _rebalance(left, successor, right)


def _rebalance(left: _Node | None, key: Any, right: _Node | None) -> _Node:
    """Join subtrees whose heights differ by at most two, rotating if they differ by two."""
    if _height(left) > _height(right) + 1:
        outer, pivot, inner, _ = left
        if _height(inner) > _height(outer):
            outer = _make_node(outer, pivot, inner.left)
            pivot = inner.key
            inner = inner.right
        return _make_node(outer, pivot, _make_node(inner, key, right))
    if _height(right) > _height(left) + 1:
        inner, pivot, outer, _ = right
        if _height(inner) > _height(outer):
            inner, pivot, outer = (
                inner.left,
                inner.key,
                _make_node(inner.right, pivot, outer),
            )
        return _make_node(_make_node(left, key, inner), pivot, outer)
    return _make_node(left, key, right)


def _make_node(left: _Node | None, key: Any, right: _Node | None) -> _Node:
    return _Node(left, key, right, 1 + max(_height(left), _height(right)))


def _height(node: _Node | None) -> int:
    return node.height if node else 0
