"""User-defined Python metrics, computed from each group's labels and logits.

Both kinds of metric receive NumPy arrays: n labels and n rows of logits. A plain function receives the whole group at
once, so each group is collected in a single task. A :class:`MergeableMetric` is aggregated map-side, one block at a
time, and only its partial states are shuffled, so it supports groups of any size. If a metric fails on a group, only
that value is affected.
"""

from __future__ import annotations

import math
import operator
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import batched
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from visionframe.defaults import CLASSES
from visionframe.operators.evaluation import prepare_for_evaluation
from visionframe.operators.keys import build_key_filter, union_by_name
from visionframe.operators.stages import vectors_to_matrix, iter_sorted_groups
from visionframe.runtime import materialize, ship_package, get_target_partitions

# With four classes, this many rows use 0.8 GB, and a task holds up to three copies.
MAX_COLLECTED_ROWS = 20_000_000

PlainMetric = Callable[[np.ndarray, np.ndarray], float]

_BLOCK_ROWS = 65_536
_OUTPUT_ROWS = 1_000
_RESULT_SCHEMA = "metric string, n long, value double, reason string"


@dataclass(frozen=True)
class MergeableMetric:
    """A metric computed by partial aggregation.

    ``partial`` computes the state for a block of rows, ``merge`` combines two states, and ``finish`` returns the value.
    States are merged in arbitrary order and must be picklable. The default merge is addition, which suits arrays of sums.
    """

    partial: Callable[[np.ndarray, np.ndarray], Any]
    finish: Callable[[Any], float]
    merge: Callable[[Any, Any], Any] = operator.add


@dataclass(frozen=True)
class _MetricFailure:
    reason: str


def evaluate_user_metrics(
    scored_df: DataFrame,
    metrics: Mapping[str, PlainMetric | MergeableMetric],
    by: Sequence[str] = (),
    classes: Sequence[str] = CLASSES,
    max_gathered_rows: int = MAX_COLLECTED_ROWS,
) -> DataFrame:
    """Return the row count ``n`` and the ``value`` for each ``metric`` and each group that has rows to evaluate.

    A metric that raises or returns a non-finite result is marked as ``failed``, with a null value and a ``reason``.
    The same applies to a plain function on a group larger than ``max_gathered_rows``, which would otherwise fail the
    job with an out-of-memory error. Plain functions receive sorted rows, so results do not depend on input order.
    """
    if not metrics:
        raise ValueError("Give at least one metric.")
    eval_df = prepare_for_evaluation(scored_df, classes).select(
        *by, "label", "scores", "copies"
    )
    mergeable_metrics = {
        name: metric
        for name, metric in metrics.items()
        if isinstance(metric, MergeableMetric)
    }
    plain_metrics = {
        name: metric
        for name, metric in metrics.items()
        if name not in mergeable_metrics
    }
    result_dfs = []
    if mergeable_metrics:
        states_df = _map_groups(
            eval_df,
            by,
            partial(_compute_partial_states, mergeable_metrics),
            "n long, states array<binary>",
        )
        result_dfs.append(
            _map_groups(
                _repartition_by_group(states_df, by),
                by,
                partial(_finalize_metrics, mergeable_metrics),
                _RESULT_SCHEMA,
            )
        )
    if plain_metrics:
        group_key = F.to_json(F.struct(F.lit(0), *by))
        group_sizes_df = (
            eval_df.groupBy(*by)
            .agg(F.sum("copies").alias("n"))
            .withColumn("_group", group_key)
        )
        oversized_df = materialize(group_sizes_df.where(F.col("n") > max_gathered_rows))
        within_limit_df = build_key_filter(oversized_df.select("_group"), "left_anti")(
            eval_df.withColumn("_group", group_key)
        ).drop("_group")
        sort_cols = ("label", "scores")
        result_dfs.append(
            _map_groups(
                _repartition_by_group(within_limit_df, by),
                by,
                partial(_compute_plain_metrics, plain_metrics),
                _RESULT_SCHEMA,
                sort_cols,
            )
        )
        reason = F.lit(
            f"A plain function takes {max_gathered_rows} rows at most; make it a MergeableMetric."
        )
        result_dfs.append(
            oversized_df.select(
                *by,
                F.explode(F.lit(list(plain_metrics))).alias("metric"),
                "n",
                reason.alias("reason"),
            )
        )
    return union_by_name(result_dfs).select(
        *by,
        "metric",
        "n",
        "value",
        F.col("reason").isNotNull().alias("failed"),
        "reason",
    )


def _repartition_by_group(df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Repartition by group key with an explicit partition count.

    Groups cost far more to process than their size in bytes suggests, so Spark must not coalesce partitions by size.
    """
    return (
        df.repartition(get_target_partitions(df.sparkSession), *by)
        if by
        else df.repartition(1)
    )


def _map_groups(
    df: DataFrame,
    by: Sequence[str],
    func: Callable[..., Iterable[tuple]],
    output_schema: str,
    order: Sequence[str] = (),
) -> DataFrame:
    """Apply ``func`` to the batches of each group within each partition; it yields rows matching ``output_schema``."""
    schema = StructType(
        [*(df.schema[name] for name in by), *StructType.fromDDL(output_schema)]
    )
    arrow_schema = to_arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        results = (
            (*key, *row)
            for key, group_batches in iter_sorted_groups(batches, by)
            for row in func(group_batches)
        )
        for chunk in batched(results, _OUTPUT_ROWS):
            yield pa.record_batch(
                list(map(list, zip(*chunk, strict=True))), arrow_schema
            )

    ship_package(df.sparkSession)
    return (df.sortWithinPartitions(*by, *order) if by or order else df).mapInArrow(
        process_partition, schema
    )


def _iter_blocks(
    parts: Iterable[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield labels and logits in blocks of bounded size, repeating each row ``copies`` times."""
    for batch in parts:
        labels = batch["label"].to_numpy()
        logits = vectors_to_matrix(batch["scores"])
        end_offsets = batch["copies"].to_numpy().cumsum()
        for start in range(0, end_offsets[-1], _BLOCK_ROWS):
            indices = np.searchsorted(
                end_offsets,
                np.arange(start, min(start + _BLOCK_ROWS, end_offsets[-1])),
                side="right",
            )
            yield labels[indices].astype(np.int64), logits[indices]


def _compute_plain_metrics(
    metrics: Mapping[str, PlainMetric], parts: Iterable[pa.RecordBatch]
) -> Iterator[tuple]:
    labels, logits = map(np.concatenate, zip(*_iter_blocks(parts), strict=True))
    for name, metric in metrics.items():
        yield name, len(labels), *_to_value_and_reason(
            _try_call(metric, labels.copy(), logits.copy())
        )


def _compute_partial_states(
    metrics: Mapping[str, MergeableMetric], parts: Iterable[pa.RecordBatch]
) -> Iterator[tuple]:
    def compute_block_states(
        labels: np.ndarray, logits: np.ndarray
    ) -> tuple[int, list]:
        return len(labels), [
            _try_call(metric.partial, labels.copy(), logits.copy())
            for metric in metrics.values()
        ]

    n, states = _merge_states(
        metrics, (compute_block_states(*block) for block in _iter_blocks(parts))
    )
    pickled = (_try_call(cloudpickle.dumps, state) for state in states)
    yield n, [
        cloudpickle.dumps(state) if isinstance(state, _MetricFailure) else state
        for state in pickled
    ]


def _finalize_metrics(
    metrics: Mapping[str, MergeableMetric], parts: Iterable[pa.RecordBatch]
) -> Iterator[tuple]:
    rows = (
        row
        for batch in parts
        for row in zip(batch["n"].to_pylist(), batch["states"].to_pylist(), strict=True)
    )
    n, states = _merge_states(
        metrics,
        ((count, list(map(cloudpickle.loads, pickled))) for count, pickled in rows),
    )
    for (name, metric), state in zip(metrics.items(), states, strict=True):
        yield name, n, *_to_value_and_reason(_try_call(metric.finish, state))


def _merge_states(
    metrics: Mapping[str, MergeableMetric], partial_results: Iterator[tuple[int, list]]
) -> tuple[int, list]:
    """Reduce ``(count, states)`` pairs to the total row count and one merged state per metric."""
    n, states = next(partial_results)
    for count, other_states in partial_results:
        merge_inputs = zip(metrics.values(), states, other_states, strict=True)
        n = n + count
        states = [
            _try_call(metric.merge, state, other)
            for metric, state, other in merge_inputs
        ]
    return n, states


def _try_call(func: Callable, *args: Any) -> Any:
    """Return ``func(*args)``, or a ``_MetricFailure`` if it raises. A failure passed as an argument is propagated."""
    if failures := [arg for arg in args if isinstance(arg, _MetricFailure)]:
        return min(failures, key=operator.attrgetter("reason"))
    try:
        return func(*args)
    except Exception as error:
        return _MetricFailure(f"{type(error).__name__}: {error}")


def _to_value_and_reason(result: Any) -> tuple[float | None, str | None]:
    value = _try_call(float, result)
    if isinstance(value, _MetricFailure):
        return None, value.reason
    return (value, None) if math.isfinite(value) else (None, f"The result is {value}.")
