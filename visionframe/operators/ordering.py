"""Exact row numbering and running aggregates over groups of any size.

A regular window function processes each group in a single task. To avoid that bottleneck, the sort order is first split
into *slices*: contiguous ranges that each fit in one task. Window functions run within each slice, and a summary table
with one row per slice propagates the running aggregates across slices.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from visionframe.runtime import materialize, get_target_partitions

SLICE_COLUMN = "_slice"

# A group is large if its row count exceeds the table's average slice size, clamped to these (min, max) bounds.
LARGE_GROUP_ROWS = (5_000, 200_000)

_SLICES_PER_TASK = 8
_MAX_COLLECTED_GROUPS = 10_000


def split_by_group_size(df: DataFrame, by: Sequence[str]) -> dict[str, DataFrame]:
    """Split rows by group size into ``small`` and ``large`` DataFrames, omitting one if the other holds all rows."""
    return {
        size_class: subset_df
        for size_class, (subset_df, _) in split_by_group_size_with_counts(
            df, by
        ).items()
    }


def split_by_group_size_with_counts(
    df: DataFrame, by: Sequence[str]
) -> dict[str, tuple[DataFrame, int]]:
    """Like :func:`split_by_group_size`, but also return the row count of each DataFrame.

    Only the key hashes of the largest groups are collected; the remaining groups are too small to cause stragglers.
    """
    min_threshold, max_threshold = LARGE_GROUP_ROWS
    group_hash = F.xxhash64(F.lit(0), *by)
    counts_df = (
        df.groupBy(group_hash.alias("group"))
        .count()
        .rollup("group")
        .agg(F.sum("count").alias("rows"))
    )
    candidates_df = counts_df.filter(
        (F.col("rows") > min_threshold) | F.col("group").isNull()
    )
    top_counts = dict(
        candidates_df.orderBy(F.desc("rows")).limit(_MAX_COLLECTED_GROUPS).collect()
    )
    total_rows = top_counts.pop(None, 0)
    avg_slice_rows = total_rows / (
        _SLICES_PER_TASK * get_target_partitions(df.sparkSession)
    )
    large_groups = {
        key: count
        for key, count in top_counts.items()
        if count > min(avg_slice_rows, max_threshold)
    }
    if not large_groups:
        return {"small": (df, total_rows)}
    if (large_rows := sum(large_groups.values())) == total_rows:
        return {"large": (df, total_rows)}
    is_large = group_hash.isin(list(large_groups))
    return {
        "small": (df.filter(~is_large), total_rows - large_rows),
        "large": (df.filter(is_large), large_rows),
    }


def assign_range_slices(
    df: DataFrame, order: Sequence[Column | str], num_slices: int | None = None
) -> DataFrame:
    """Range-partition by ``order`` into slices of roughly equal size and add an ascending slice ID.

    Spark resamples the range boundaries each time it plans the result, so materialize it before reading it twice.
    """
    return df.repartitionByRange(
        *([num_slices] if num_slices else []), *order
    ).withColumn(SLICE_COLUMN, F.spark_partition_id())


def preceding_rows_window(
    by: Sequence[Column | str], order: Sequence[Column | str]
) -> WindowSpec:
    """Return a window over all preceding rows, excluding the current row."""
    return (
        Window.partitionBy(*by)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def number_rows(
    df: DataFrame, order: Sequence[Column | str], by: Sequence[str] = ()
) -> DataFrame:
    """Add each row's zero-based ``position`` within its group, and the group size as ``group_rows``."""
    return number_sliced_rows(
        materialize(assign_range_slices(df, [*by, *order])), order, by
    ).drop(SLICE_COLUMN)


def number_rows_randomly(
    df: DataFrame, random_value: Column, tiebreaker: str, by: Sequence[str] = ()
) -> DataFrame:
    """Like :func:`number_rows`, but ordered by a uniform random value, so slice boundaries need no sampling."""
    num_slices = _SLICES_PER_TASK * get_target_partitions(df.sparkSession)
    sliced_df = df.withColumn("_draw", random_value).withColumn(
        SLICE_COLUMN, F.floor(F.col("_draw") * num_slices)
    )
    return number_sliced_rows(sliced_df, ["_draw", tiebreaker], by).drop(
        "_draw", SLICE_COLUMN
    )


def number_sliced_rows(
    sliced_df: DataFrame, order: Sequence[Column | str], by: Sequence[str] = ()
) -> DataFrame:
    """Like :func:`number_rows`, for rows that already have a stable slice ID; ``order`` sorts within each slice."""
    slice_counts_df = sliced_df.groupBy(*by, SLICE_COLUMN).count()
    slice_stats = {
        "_offset": F.coalesce(
            F.sum("count").over(preceding_rows_window(by, [SLICE_COLUMN])), F.lit(0)
        ),
        "group_rows": F.sum("count").over(Window.partitionBy(*by)),
    }
    joined_df = _join_slice_values(
        sliced_df, slice_counts_df.withColumns(slice_stats).drop("count"), by
    )
    slice_row_number = F.row_number().over(Window.partitionBy("_part").orderBy(*order))
    return joined_df.withColumn(
        "position", F.col("_offset") + slice_row_number - 1
    ).drop("_part", "_offset")


def with_preceding_max(
    df: DataFrame, value_col: str, order: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Add ``earlier_max``, the maximum of ``value_col`` over the group's preceding rows, or null if there is none."""
    sliced_df = materialize(assign_range_slices(df, [*by, *order]))
    slice_max_df = sliced_df.groupBy(*by, SLICE_COLUMN).agg(
        F.max(value_col).alias("_peak")
    )
    joined_df = _join_slice_values(
        sliced_df,
        slice_max_df.withColumn(
            "_peak", F.max("_peak").over(preceding_rows_window(by, [SLICE_COLUMN]))
        ),
        by,
    )
    max_within_slice = F.max(value_col).over(preceding_rows_window(["_part"], order))
    return joined_df.select(
        *df.columns, F.greatest("_peak", max_within_slice).alias("earlier_max")
    )


def _join_slice_values(
    sliced_df: DataFrame, slice_values_df: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Join on a single struct key, ``_part``, so that null keys match and the next window reuses the partitioning."""
    join_key = F.struct(*by, SLICE_COLUMN)
    return sliced_df.withColumn("_part", join_key).join(
        slice_values_df.withColumn("_part", join_key).drop(*by, SLICE_COLUMN), "_part"
    )
