"""Inverted list scan with early abandonment, based on Gao and Long's ADSampling (SIGMOD 2023).

An extra dimension maps all vectors onto a sphere, reducing maximum inner product search to nearest neighbour search. A
random rotation then spreads each distance evenly across dimensions, so the first few are enough to estimate it. A
candidate is pruned as soon as a hypothesis test on its partial distance rejects it as closer than the current k-th best.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

# Partial distances are float32 values up to 4; a candidate must exceed a threshold by more than this to be pruned.
_ROUNDING_TOLERANCE = 1e-5
# Below this fraction of remaining candidates, per-pair updates are cheaper than another matrix multiplication.
_SPARSE_THRESHOLD = 0.04
_ROWS_PER_CHUNK = 512
_PAIRS_PER_CHUNK = 20_000


@dataclass(frozen=True)
class SphereTransform:
    """Maps vectors with a norm of at most ``radius`` onto the rotated unit sphere."""

    radius: float
    rotation: np.ndarray

    @classmethod
    def random(
        cls, dimensions: int, radius: float, rng: np.random.Generator
    ) -> SphereTransform:
        return cls(
            radius, np.linalg.qr(rng.normal(size=(dimensions + 1, dimensions + 1)))[0]
        )

    def of_rows(self, vectors: np.ndarray) -> np.ndarray:
        scaled = vectors / self.radius
        extra_coordinate = np.sqrt(
            np.maximum(1 - (scaled**2).sum(axis=1, keepdims=True), 0)
        )
        return (np.hstack([scaled, extra_coordinate]) @ self.rotation).astype(
            np.float32
        )

    def of_queries(self, vectors: np.ndarray) -> np.ndarray:
        return (
            vectors
            / np.linalg.norm(vectors, axis=1, keepdims=True)
            @ self.rotation[:-1]
        ).astype(np.float32)

    def squared_distances(self, queries: np.ndarray, scores: np.ndarray) -> np.ndarray:
        """Convert each query's inner product score to a squared distance on the unit sphere."""
        return np.maximum(
            2 - 2 * scores / (np.linalg.norm(queries, axis=1) * self.radius), 0
        )


@dataclass(frozen=True)
class EarlyAbandonTest:
    """A hypothesis test run every ``block_dimensions`` dimensions, with a margin of ``deviations`` standard deviations.

    With infinite ``deviations``, a candidate is pruned only when its partial distance alone exceeds the threshold, so
    pruning is lossless.
    """

    block_dimensions: int = 16
    deviations: float = 3.5

    def blocks(self, points: np.ndarray) -> list[np.ndarray]:
        num_blocks = -(-points.shape[1] // self.block_dimensions)
        return [
            np.ascontiguousarray(block)
            for block in np.array_split(points, num_blocks, axis=1)
        ]

    def limits(self, blocks: list[np.ndarray]) -> np.ndarray:
        """Return an upper confidence bound on the beta-distributed fraction of squared distance after each block."""
        cumulative_dims = np.cumsum([block.shape[1] for block in blocks])
        mean = cumulative_dims / cumulative_dims[-1]
        std = np.sqrt(2 * mean * (1 - mean) / (cumulative_dims[-1] + 2))
        return np.append(np.minimum(mean[:-1] + self.deviations * std[:-1], 1), 1.0)


class Shard:
    """An in-memory shard of full or partial inverted lists: the original vectors, and rotated ones in column blocks."""

    def __init__(
        self,
        ids: np.ndarray,
        list_ids: np.ndarray,
        vectors: np.ndarray,
        transform: SphereTransform,
        test: EarlyAbandonTest,
        k: int,
    ) -> None:
        rows = _top_k_eligible_rows(ids, vectors, k)
        rows = rows[np.argsort(list_ids[rows], kind="stable")]
        self.ids = ids[rows]
        self.lists = list_ids[rows]
        self.vectors = vectors[rows]
        self.sphere = transform
        self.test = test
        self.k = k
        self.blocks = test.blocks(transform.of_rows(self.vectors))

    def search(
        self,
        ids: np.ndarray,
        vectors: np.ndarray,
        min_scores: np.ndarray,
        probe_queries: np.ndarray,
        probe_lists: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the query id, row id and exact score of each query's top k rows that meet its minimum score.

        Query ``probe_queries[i]`` probes list ``probe_lists[i]``. Rows with the query's own id are excluded.
        """
        query_blocks = self.test.blocks(self.sphere.of_queries(vectors))
        best_ids = np.zeros((len(ids), self.k), np.int64)
        best_scores = np.full((len(ids), self.k), -np.inf)
        order = np.argsort(probe_lists, kind="stable")
        list_ids, list_offsets = np.unique(probe_lists[order], return_index=True)
        for list_id, list_queries in zip(
            list_ids, np.split(probe_queries[order], list_offsets[1:]), strict=True
        ):
            start, end = np.searchsorted(self.lists, [list_id, list_id + 1])
            for chunk_start in range(start, end, _ROWS_PER_CHUNK):
                score_thresholds = np.maximum(
                    min_scores[list_queries], best_scores[list_queries, -1]
                )
                squared_radii = self.sphere.squared_distances(
                    vectors[list_queries], score_thresholds
                )
                rows = slice(chunk_start, min(chunk_start + _ROWS_PER_CHUNK, end))
                query_idx, row_idx = self.survivors(
                    [block[list_queries] for block in query_blocks], rows, squared_radii
                )
                query_idx = list_queries[query_idx]
                row_idx = row_idx + chunk_start
                scores = exact_scores(vectors, self.vectors, query_idx, row_idx)
                is_eligible = (self.ids[row_idx] != ids[query_idx]) & (
                    scores >= min_scores[query_idx]
                )
                _merge_top_k(
                    best_ids,
                    best_scores,
                    query_idx[is_eligible],
                    self.ids[row_idx[is_eligible]],
                    scores[is_eligible],
                )
        query_idx, rank = np.nonzero(best_scores > -np.inf)
        return ids[query_idx], best_ids[query_idx, rank], best_scores[query_idx, rank]

    def survivors(
        self, query_blocks: list[np.ndarray], rows: slice, squared_radii: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the (query, row) index pairs that pass every pruning test against the query's squared radius."""
        steps = zip(
            query_blocks,
            (block[rows] for block in self.blocks),
            self.test.limits(self.blocks),
            strict=True,
        )
        partial_dists = np.zeros(
            (len(squared_radii), rows.stop - rows.start), np.float32
        )
        is_candidate = np.ones(partial_dists.shape, bool)
        for query_block, row_block, limit in steps:
            partial_dists += (
                (query_block**2).sum(axis=1)[:, None]
                + (row_block**2).sum(axis=1)
                - 2 * query_block @ row_block.T
            )
            is_candidate &= (
                partial_dists
                <= (squared_radii * limit + _ROUNDING_TOLERANCE).astype(np.float32)[
                    :, None
                ]
            )
            if np.count_nonzero(is_candidate) < _SPARSE_THRESHOLD * is_candidate.size:
                break
        else:
            if partial_dists.shape[1] > self.k:
                is_candidate &= (
                    partial_dists
                    <= np.partition(partial_dists, self.k, axis=1)[:, [self.k]]
                    + _ROUNDING_TOLERANCE
                )
        query_idx, row_idx = np.nonzero(is_candidate)
        partial_dists = partial_dists[query_idx, row_idx]
        for query_block, row_block, limit in steps:
            partial_dists += ((query_block[query_idx] - row_block[row_idx]) ** 2).sum(
                axis=1
            )
            within_limit = (
                partial_dists <= squared_radii[query_idx] * limit + _ROUNDING_TOLERANCE
            )
            query_idx = query_idx[within_limit]
            row_idx = row_idx[within_limit]
            partial_dists = partial_dists[within_limit]
        return query_idx, row_idx


def exact_scores(
    queries: np.ndarray, vectors: np.ndarray, query_idx: np.ndarray, row_idx: np.ndarray
) -> np.ndarray:
    """Compute the inner product of each (query, row) pair, summing in a fixed order so identical vectors tie exactly."""
    scores = np.empty(len(query_idx))
    for start in range(0, len(query_idx), _PAIRS_PER_CHUNK):
        chunk = slice(start, start + _PAIRS_PER_CHUNK)
        scores[chunk] = (queries[query_idx[chunk]] * vectors[row_idx[chunk]]).sum(
            axis=1
        )
    return scores


def top_k_pairs(
    query_idx: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int
) -> np.ndarray:
    """Return the indices of each query's top k pairs, sorted by query, descending score, then ascending id."""
    order = np.lexsort((ids, -scores, query_idx))
    return order[
        np.arange(len(order)) - np.searchsorted(query_idx[order], query_idx[order]) < k
    ]


def _merge_top_k(
    best_ids: np.ndarray,
    best_scores: np.ndarray,
    query_idx: np.ndarray,
    ids: np.ndarray,
    scores: np.ndarray,
) -> None:
    updated_queries = np.unique(query_idx)
    k = best_ids.shape[1]
    ids = np.append(best_ids[updated_queries], ids)
    scores = np.append(best_scores[updated_queries], scores)
    top_idx = top_k_pairs(
        np.append(updated_queries.repeat(k), query_idx), ids, scores, k
    ).reshape(-1, k)
    best_ids[updated_queries], best_scores[updated_queries] = (
        ids[top_idx],
        scores[top_idx],
    )


def _top_k_eligible_rows(ids: np.ndarray, vectors: np.ndarray, k: int) -> np.ndarray:
    """Return the row indices of the k + 1 smallest distinct ids in each group of identical vectors.

    Ties are broken by the smaller id, so no other duplicate can reach the top k. The extra row allows for excluding the
    query itself.
    """
    vector_bytes = (
        np.ascontiguousarray(vectors)
        .view(f"V{vectors.shape[1] * vectors.itemsize}")
        .ravel()
    )
    group_ids = np.unique(vector_bytes, return_inverse=True)[1]
    distinct_rows = np.unique(
        np.stack([group_ids, ids], axis=1), axis=0, return_index=True
    )[1]
    return distinct_rows[
        top_k_pairs(
            group_ids[distinct_rows],
            ids[distinct_rows],
            np.zeros(len(distinct_rows)),
            k + 1,
        )
    ]
