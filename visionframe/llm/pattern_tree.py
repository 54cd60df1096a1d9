"""An array-backed frequent-pattern tree (Han, Pei and Yin, SIGMOD 2000), built and traversed level by level."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from visionframe.llm.buffers import factorize_pairs, sum_by_group

_ROOT = -1


@dataclass(frozen=True)
class PatternTree:
    """A prefix tree in which rows with a common prefix share a path.

    For each node, ``parents`` holds its parent, ``places`` the index of its item in the input array, and ``weights``
    the number of rows that pass through it.
    """

    parents: np.ndarray
    places: np.ndarray
    weights: np.ndarray

    @classmethod
    def of(
        cls, items: np.ndarray, lengths: np.ndarray, multiplicities: np.ndarray
    ) -> PatternTree:
        """Build a tree from rows given as flattened ``items`` and ``lengths``, weighted by ``multiplicities``."""
        starts = lengths.cumsum() - lengths
        rows = np.arange(len(lengths))
        nodes = np.full(len(lengths), _ROOT)
        levels = [np.empty((3, 0), np.int64)]
        num_nodes = 0
        for depth in range(lengths.max(initial=0)):
            is_active = lengths[rows] > depth
            rows, nodes = rows[is_active], nodes[is_active]
            positions = starts[rows] + depth
            unique_idx, children = factorize_pairs(nodes, items[positions])
            levels.append(
                np.stack(
                    [
                        nodes[unique_idx],
                        positions[unique_idx],
                        sum_by_group(children, multiplicities[rows]),
                    ]
                )
            )
            nodes = num_nodes + children
            num_nodes = num_nodes + len(unique_idx)
        return cls(*np.hstack(levels))

    def generations(self) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield (node item indices, ancestor item indices, node weights) for parents, then grandparents, and so on."""
        nodes = np.flatnonzero(self.parents != _ROOT)
        ancestors = self.parents[nodes]
        while len(nodes):
            yield self.places[nodes], self.places[ancestors], self.weights[nodes]
            has_parent = self.parents[ancestors] != _ROOT
            nodes = nodes[has_parent]
            ancestors = self.parents[ancestors[has_parent]]
