"""Vectorized union-find for reducing a task's edges to a spanning forest."""

import numpy as np

from clickloom.shipping import register_module_by_value

register_module_by_value(__name__)


class UnionFind:
    """Disjoint sets over ``range(size)``. Each element points directly to its set's minimum."""

    def __init__(self, size: int):
        self._roots = np.arange(size)

    def unite(self, left: np.ndarray, right: np.ndarray) -> None:
        """Merge the sets containing ``left[i]`` and ``right[i]``, for all ``i``."""
        while True:
            left = self._roots[left]
            right = self._roots[right]
            roots_differ = left != right
            if not roots_differ.any():
                return
            left = left[roots_differ]
            right = right[roots_differ]
            np.minimum.at(self._roots, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(
                compressed := self._roots[self._roots], self._roots
            ):
                self._roots = compressed

    def edges(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the non-root members and their roots (the smallest member of each set)."""
        members = np.flatnonzero(self._roots != np.arange(len(self._roots)))
        return members, self._roots[members]
