"""Approximate nearest neighbour search by inner product, using an inverted file (IVF) index.

The inverted lists are concatenated and split into *shards* of bounded size, so a skewed list is spread across tasks.
Each query is routed once to every shard containing a list it probes. Queries are streamed through each shard, so
there is no limit on their number. See :mod:`visionframe.llm.dimension_scan` for how the lists are scanned.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from visionframe.defaults import SEED
from visionframe.functions.draws import uniform
from visionframe.functions.vectors import floor_div, is_finite_vector
from visionframe.llm.dimension_scan import (
    EarlyAbandonTest,
    Shard,
    SphereTransform,
    top_k_pairs,
    exact_scores,
)
from visionframe.llm.text import array_sum
from visionframe.operators.stages import vectors_to_matrix
from visionframe.runtime import (
    materialize,
    ship_package,
    create_small_dataframe,
    get_target_partitions,
)

_PAIRS_SCHEMA = "query_id long, vec_id long, score double"
_RESULT_SCHEMA = "query_id long, rank int, vec_id long, score double"
_SAMPLE_ROWS_PER_LIST = 16
_MIN_SHARD_ROWS = 256
_KMEANS_ITERATIONS = 8
_ROWS_PER_CHUNK = 1_024
# Fraction of a query's probed lists that is scanned first to set the early-abandon threshold for the remaining lists.
_NEAR_FRACTION = 0.1


@dataclass(frozen=True)
class IndexLayout:
    """Index metadata broadcast to tasks. Its size depends on ``sample_rows`` and the vector dimension."""

    sphere: SphereTransform
    centres: np.ndarray
    list_sizes: np.ndarray
    shard_rows: int

    def lists_by_nearness(self, queries: np.ndarray) -> np.ndarray:
        scores = np.where(
            self.list_sizes > 0,
            self.sphere.of_queries(queries) @ self.centres.T,
            -np.inf,
        )
        return np.argsort(-scores, axis=1, kind="stable")[
            :, : np.count_nonzero(self.list_sizes)
        ]

    def visits(self, queries: np.ndarray, probes: range, k: int) -> np.ndarray:
        """Return sorted (query, shard, list) rows. The first probe spans enough lists to cover more than k rows."""
        lists = self.lists_by_nearness(queries)
        sizes = self.list_sizes[lists]
        rank = np.arange(lists.shape[1])
        rank = np.where(sizes.cumsum(axis=1) - sizes <= k, 0, rank)
        query_idx, rank_idx = np.nonzero((rank >= probes.start) & (rank < probes.stop))
        list_ids = lists[query_idx, rank_idx]
        ends = self.list_sizes.cumsum()
        first_shard = (ends - self.list_sizes)[list_ids] // self.shard_rows
        last_shard = (ends - 1)[list_ids] // self.shard_rows
        probe_idx = np.repeat(np.arange(len(query_idx)), last_shard - first_shard + 1)
        shard_ids = (
            first_shard[probe_idx]
            + np.arange(len(probe_idx))
            - np.searchsorted(probe_idx, probe_idx)
        )
        return np.stack([query_idx[probe_idx], shard_ids, list_ids[probe_idx]], axis=1)[
            np.lexsort((shard_ids, query_idx[probe_idx]))
        ]


@dataclass(frozen=True)
class VectorIndex:
    """An IVF index. ``rows`` holds ``vec_id``, ``vector``, ``list_id`` and ``shard``. An empty index has no layout."""

    rows: DataFrame
    layout: IndexLayout | None

    def search(
        self,
        queries: DataFrame,
        k: int = 20,
        probes: int | None = None,
        target_recall: float = 0.97,
        test: EarlyAbandonTest = EarlyAbandonTest(),
    ) -> DataFrame:
        """Find the approximate k nearest rows for each query (``vec_id``, ``embedding``), or all rows if fewer exist.

        Returns ``query_id``, a 1-based ``rank``, ``vec_id`` and ``score``, the exact inner product in double precision.
        Ties go to the smaller id, and a query never matches its own id. If ``probes`` is omitted, the number of lists
        to probe is estimated by :meth:`probes_for`. Queries are validated by the same rules as indexed rows and are
        deduplicated by id, keeping the lexicographically largest vector.
        """
        if self.layout is None:
            return create_small_dataframe(queries.sparkSession, [], _RESULT_SCHEMA)
        deduped = self._distinct(queries)
        probes = probes or self.probes_for(queries, k, target_recall)
        initial_probes = math.ceil(probes * _NEAR_FRACTION)
        candidates = materialize(
            _select_top_k(
                self._scan(
                    deduped.withColumn("floor", F.lit(-math.inf)),
                    range(initial_probes),
                    k,
                    test,
                ),
                k,
            )
        )
        thresholds = (
            candidates.filter(F.col("rank") == k)
            .select("query_id", "score")
            .toDF("vec_id", "floor")
        )
        with_thresholds = deduped.join(thresholds, "vec_id", "left").fillna(
            {"floor": -math.inf}
        )
        return _select_top_k(
            candidates.drop("rank").union(
                self._scan(with_thresholds, range(initial_probes, probes), k, test)
            ),
            k,
        )

    def search_exactly(self, queries: DataFrame, k: int = 20) -> DataFrame:
        """Run :meth:`search` over all lists with no lossy pruning. Results match brute force, including ties."""
        num_lists = len(self.layout.centres) if self.layout else None
        return self.search(
            queries, k, num_lists, test=EarlyAbandonTest(deviations=math.inf)
        )

    def probes_for(
        self,
        queries: DataFrame,
        k: int,
        target_recall: float,
        sample_queries: int = 256,
    ) -> int:
        """Estimate the number of probes needed to reach ``target_recall``, by brute-force search on a query sample."""
        # Sample independently of the k-means training rows, whose neighbours are biased towards the nearest lists.
        sample = _sample(self._distinct(queries), sample_queries, "probes")
        if not sample.num_rows:
            return 1
        query_ids = sample["vec_id"].to_numpy()
        query_vectors = vectors_to_matrix(sample["vector"])

        def brute_force_top_k(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            top_k = [
                np.empty(0, dtype)
                for dtype in (np.int64, np.int64, np.float64, np.int64)
            ]
            for chunk in _slice_batches(batches):
                row_ids = chunk["vec_id"].to_numpy()
                rows = vectors_to_matrix(chunk["vector"])
                scores = np.where(
                    query_ids[:, None] == row_ids, -np.inf, query_vectors @ rows.T
                )
                thresholds = np.sort(scores, axis=1)[:, -k:][:, :1]
                query_idx, row_idx = np.nonzero(
                    (scores >= thresholds) & (scores > -np.inf)
                )
                candidates = (
                    query_idx,
                    row_ids[row_idx],
                    exact_scores(query_vectors, rows, query_idx, row_idx),
                    chunk["list_id"].to_numpy()[row_idx],
                )
                top_k = [
                    np.append(*pair) for pair in zip(top_k, candidates, strict=True)
                ]
                top_k_idx = top_k_pairs(*top_k[:3], k)
                top_k = [column[top_k_idx] for column in top_k]
            yield pa.record_batch(top_k, ["query_id", "vec_id", "score", "list_id"])

        ground_truth = _select_top_k(
            self.rows.mapInArrow(brute_force_top_k, f"{_PAIRS_SCHEMA}, list_id long"),
            k,
            "list_id",
        ).toArrow()
        probe_order = self.layout.lists_by_nearness(query_vectors)
        list_ranks = np.zeros((len(query_ids), len(self.layout.centres)), np.int64)
        np.put_along_axis(
            list_ranks, probe_order, np.arange(probe_order.shape[1]), axis=1
        )
        required_ranks = list_ranks[
            ground_truth["query_id"].to_numpy(), ground_truth["list_id"].to_numpy()
        ]
        return (
            int(np.quantile(required_ranks, target_recall, method="higher")) + 1
            if len(required_ranks)
            else 1
        )

    def _distinct(self, queries: DataFrame) -> DataFrame:
        valid_df = _filter_valid_vectors(queries).filter(
            F.size("vector") == len(self.layout.sphere.rotation) - 1
        )
        return valid_df.groupBy("vec_id").agg(F.max("vector").alias("vector"))

    def _scan(
        self, queries: DataFrame, probes: range, k: int, test: EarlyAbandonTest
    ) -> DataFrame:
        """Return each query's top k rows per shard, scanning only the lists whose proximity rank is in ``probes``."""
        layout_bc = queries.sparkSession.sparkContext.broadcast(self.layout)

        def route_queries(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for chunk in _slice_batches(batches):
                query_idx, shard_ids, list_ids = layout_bc.value.visits(
                    vectors_to_matrix(chunk["vector"]), probes, k
                ).T
                starts = np.flatnonzero(
                    np.diff(query_idx, prepend=-1) | np.diff(shard_ids, prepend=-1)
                )
                grouped = pa.ListArray.from_arrays(
                    np.append(starts, len(list_ids)).astype(np.int32), list_ids
                )
                yield chunk.take(query_idx[starts]).append_column(
                    "shard", shard_ids[starts]
                ).append_column("lists", grouped)

        def scan_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            shard_cache = {}
            for (shard_id, is_query), runs in groupby(
                _split_by_shard(batches), key=lambda run: run[0]
            ):
                chunks = (chunk for _, chunk in runs)
                if not is_query:
                    rows = pa.Table.from_batches(chunks)
                    columns = (
                        rows["vec_id"].to_numpy(),
                        rows["list_id"].to_numpy(),
                        vectors_to_matrix(rows["vector"]),
                    )
                    shard_cache = {
                        shard_id: Shard(*columns, layout_bc.value.sphere, test, k)
                    }
                elif shard_id in shard_cache:
                    for chunk in _slice_batches(chunks):
                        query_cols = (
                            chunk["vec_id"].to_numpy(),
                            vectors_to_matrix(chunk["vector"]),
                            chunk["floor"].to_numpy(),
                        )
                        lengths = pc.list_value_length(chunk["lists"])
                        list_ids = chunk["lists"].flatten().to_numpy()
                        pairs = shard_cache[shard_id].search(
                            *query_cols,
                            np.arange(chunk.num_rows).repeat(lengths),
                            list_ids,
                        )
                        yield pa.record_batch(
                            list(pairs), ["query_id", "vec_id", "score"]
                        )

        routed = queries.mapInArrow(
            route_queries, f"{queries.schema.toDDL()}, shard long, lists array<long>"
        )
        combined = self.rows.unionByName(routed, allowMissingColumns=True)
        combined = combined.withColumn("is_query", F.col("lists").isNotNull())
        num_shards = math.ceil(self.layout.list_sizes.sum() / self.layout.shard_rows)
        partitioned = combined.repartitionById(
            num_shards, F.col("shard").cast("int")
        ).sortWithinPartitions("shard", "is_query")
        return partitioned.mapInArrow(scan_shards, _PAIRS_SCHEMA)


def build_index(
    vectors: DataFrame, sample_rows: int = 65_536, shard_bytes: int = 64 << 20
) -> VectorIndex:
    """Build an IVF index over n rows (``vec_id``, ``embedding``) with about sqrt(n) inverted lists.

    Centroids are fitted by k-means on a sample of at most ``sample_rows`` rows, with at least 16 per list, so increase
    it to get more than 4,096 lists. Rows with a null id are dropped, as are vectors that are null, are all zero, differ
    from the most common length, or contain a null or non-finite value.
    Duplicate rows count once, other columns are ignored, and searching an empty index returns no results.
    """
    spark = vectors.sparkSession
    valid_df = _filter_valid_vectors(vectors)
    ship_package(spark)
    norm = F.sqrt(
        array_sum(
            F.transform("vector", lambda value: value.cast("double") * value), "double"
        )
    )
    length_stats = valid_df.groupBy(F.size("vector").alias("length")).agg(
        F.count("*").alias("rows"), F.max(norm)
    )
    if not (most_common := length_stats.orderBy(F.desc("rows"), "length").first()):
        return VectorIndex(valid_df, None)
    dimensions, num_rows, max_norm = most_common
    valid_df = valid_df.filter(F.size("vector") == dimensions)

    sphere = SphereTransform.random(dimensions, max_norm, np.random.default_rng(SEED))
    presampled = valid_df.filter(
        uniform("vectors", F.col("vec_id")) < 2 * sample_rows / num_rows
    )
    sample = _sample(presampled, sample_rows, "vectors")
    num_lists = min(
        math.isqrt(num_rows), max(sample.num_rows // _SAMPLE_ROWS_PER_LIST, 1)
    )
    centroids = _fit_kmeans(
        sphere.of_rows(vectors_to_matrix(sample["vector"])), num_lists
    )

    @F.arrow_udf("long")
    def assign_list_id(column: pa.Array) -> pa.Array:
        return pa.array(
            _nearest_centroids(sphere.of_rows(vectors_to_matrix(column)), centroids)
        )

    rows = materialize(valid_df.withColumn("list_id", assign_list_id("vector")))
    counts = dict(rows.groupBy("list_id").count().collect())
    sizes = np.array([counts.get(list_id, 0) for list_id in range(num_lists)])
    shard_rows = min(
        max(math.ceil(num_rows / get_target_partitions(spark)), _MIN_SHARD_ROWS),
        max(shard_bytes // dimensions // 8, 1),
    )
    extents = zip(
        range(num_lists), (sizes.cumsum() - sizes).tolist(), sizes.tolist(), strict=True
    )
    rows = rows.join(
        F.broadcast(
            create_small_dataframe(
                spark, extents, "list_id long, first long, size long"
            )
        ),
        "list_id",
    )
    shard = floor_div(
        F.col("first") + F.pmod(F.xxhash64("vec_id"), F.col("size")), shard_rows
    ).alias("shard")
    return VectorIndex(
        rows.select("vec_id", "vector", "list_id", shard),
        IndexLayout(sphere, centroids, sizes, shard_rows),
    )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    vector = F.col("vector")
    df = vectors.select(
        F.col("vec_id").cast("long"), F.col("embedding").alias("vector")
    ).dropna(subset="vec_id")
    is_zero = (F.array_min(vector) == 0) & (F.array_max(vector) == 0)
    return df.filter(is_finite_vector(vector, F.size(vector)) & ~is_zero)


def _sample(df: DataFrame, size: int, salt: str) -> pa.Table:
    return df.orderBy(uniform(salt, F.col("vec_id")), "vector").limit(size).toArrow()


def _fit_kmeans(points: np.ndarray, num_clusters: int) -> np.ndarray:
    """Run Lloyd's k-means, initialized from the first points. Empty clusters keep their previous centroid."""
    centroids = points[:num_clusters].copy()
    for _ in range(_KMEANS_ITERATIONS):
        assignments = _nearest_centroids(points, centroids)
        sums = np.stack(
            [np.bincount(assignments, column, num_clusters) for column in points.T],
            axis=1,
        )
        sizes = np.bincount(assignments, minlength=num_clusters)[:, None]
        np.divide(sums, sizes, out=centroids, where=sizes > 0)
    return centroids


def _nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    half_sq_norms = (centroids**2).sum(axis=1) / 2
    chunks = np.split(points, range(_ROWS_PER_CHUNK, len(points), _ROWS_PER_CHUNK))
    return np.concatenate(
        [(chunk @ centroids.T - half_sq_norms).argmax(axis=1) for chunk in chunks]
    )


def _select_top_k(pairs: DataFrame, k: int, *extra_cols: str) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return pairs.select(
        "query_id", rank.alias("rank"), "vec_id", "score", *extra_cols
    ).filter(F.col("rank") <= k)


def _slice_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from (
            batch.slice(offset, _ROWS_PER_CHUNK)
            for offset in range(0, batch.num_rows, _ROWS_PER_CHUNK)
        )


def _split_by_shard(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[tuple[int, bool], pa.RecordBatch]]:
    """Split sorted batches wherever ``shard`` or ``is_query`` changes, yielding that key with each slice."""
    for batch in batches:
        keys = batch["shard"].to_numpy() * 2 + batch["is_query"].to_numpy(False)
        for start, end in pairwise(
            [*np.flatnonzero(np.diff(keys, prepend=-1)), len(keys)]
        ):
            yield divmod(int(keys[start]), 2), batch.slice(start, end - start)
