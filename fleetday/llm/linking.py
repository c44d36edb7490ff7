"""Union-find over the positions of one array, for links found in blocks."""

from __future__ import annotations

import numpy as np


class Linked:
    """Groups of positions 0..n-1 joined by links; each group is named by its smallest position."""

    def __init__(self, n: int):
        self.root = np.arange(n)

    def link(self, a: np.ndarray, b: np.ndarray) -> None:
        """Join the groups of ``a[i]`` and ``b[i]`` for every i."""
        while True:
            high, low = np.maximum(self.root[a], self.root[b]), np.minimum(self.root[a], self.root[b])
            apart = high != low
            if not apart.any():
                return
            np.minimum.at(self.root, high[apart], low[apart])
            while not np.array_equal(flat := self.root[self.root], self.root):
                self.root = flat
