"""Connected components of an edge list, based on Kiveris et al., "Connected Components in MapReduce and Beyond"."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from visionframe.runtime import materialize, scratch_folder
from visionframe.sources.tables import write_and_read


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest id in its component, given undirected edges ``a``-``b``.

    Edges are directed towards the smaller id. Each iteration attaches a node's parents to its smallest parent and
    applies pointer jumping, until every component is a star; a path converges in a logarithmic number of iterations.
    Edges are grouped by their larger id, so the root of a large component only appears as a join key, where Spark can
    split the skewed partition.
    """
    directed_edges = edges.filter(F.col("a") != F.col("b")).select(
        F.greatest("a", "b").alias("child"),
        F.least("a", "b").alias("parent"),
        F.lit(True).alias("moved"),
    )
    # Write to storage: a checkpoint would retain the preceding join's size estimate, squaring it on every iteration.
    with scratch_folder(edges.sparkSession) as scratch_dir:
        for iteration in count():
            state = write_and_read(
                _with_min_parent(directed_edges), f"{scratch_dir}/{iteration}"
            )
            if not state.filter(
                F.col("moved") | (F.col("parent") != F.col("lowest"))
            ).count():
                return materialize(
                    state.select(
                        F.col("child").alias("node"), F.col("parent").alias("root")
                    )
                )
            directed_edges = _compress_paths(state)


def _with_min_parent(edges: DataFrame) -> DataFrame:
    distinct_edges = (
        edges.repartition("child")
        .groupBy("child", "parent")
        .agg(F.max("moved").alias("moved"))
    )
    return distinct_edges.withColumn(
        "lowest", F.min("parent").over(Window.partitionBy("child"))
    )


def _compress_paths(state: DataFrame) -> DataFrame:
    child, parent, min_parent, grandparent = map(
        F.col, ("child", "parent", "lowest", "onward")
    )
    reparented_edges = state.select(
        F.when(parent == min_parent, child).otherwise(parent).alias("child"),
        min_parent.alias("parent"),
        (parent != min_parent).alias("moved"),
    )
    pointers = state.filter(parent == min_parent).select(
        child.alias("parent"), min_parent.alias("onward")
    )
    return reparented_edges.join(pointers, "parent", "left").select(
        child,
        F.coalesce(grandparent, parent).alias("parent"),
        (F.col("moved") | grandparent.isNotNull()).alias("moved"),
    )
