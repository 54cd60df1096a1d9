"""Metrics that are plain aggregates.

Each function returns named aggregate columns over *judged* rows, which have ``scores``, ``label``, ``prediction`` and
``copies``, the number of examples that the row stands for. Any number of them share one aggregation with map-side
partial sums, in a batch query or in a stream. Write your own the same way.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from visionframe.defaults import CLASSES, short_name
from visionframe.functions.scores import Loss
from visionframe.functions.vectors import total

Aggregates = dict[str, Column]


def weighted_count(condition: Column) -> Column:
    """The number of examples that meet a condition."""
    return F.sum(F.when(condition, F.col("copies")).otherwise(0))


def weighted_sum(value: Column) -> Column:
    """The sum of a value over the examples."""
    return F.sum(value * F.col("copies"))


def mean_of(value: Column) -> Column:
    """The mean of a value over the examples."""
    return weighted_sum(value) / F.sum("copies")


def mean_loss(
    loss: Loss, name: str = "loss", classes: Sequence[str] = CLASSES
) -> Aggregates:
    return {name: mean_of(loss(F.col("scores"), F.col("label"), len(classes)))}


def summed_loss(
    loss: Loss, name: str = "loss_sum", classes: Sequence[str] = CLASSES
) -> Aggregates:
    return {name: weighted_sum(loss(F.col("scores"), F.col("label"), len(classes)))}


def accuracy() -> Aggregates:
    return {
        "accuracy": weighted_count(F.col("label") == F.col("prediction"))
        / F.sum("copies")
    }


def class_f1(classes: Sequence[str] = CLASSES) -> Aggregates:
    """Each class's F1, which is 0 for a class that is neither present nor predicted."""
    scores = {}
    for index, name in enumerate(classes):
        actual = F.col("label") == index
        predicted = F.col("prediction") == index
        ratio = F.try_divide(
            weighted_count(actual & predicted) * 2,
            weighted_count(actual) + weighted_count(predicted),
        )
        scores[f"f1_{short_name(name)}"] = F.coalesce(ratio, F.lit(0.0))
    return scores


def average_f1(classes: Sequence[str] = CLASSES) -> Aggregates:
    """F1 weighted by class size, averaged over all classes, and from pooled counts, where it equals accuracy."""
    scores = list(class_f1(classes).values())
    weighted = total(
        score * weighted_count(F.col("label") == index)
        for index, score in enumerate(scores)
    )
    return {
        "f1_weighted": weighted / F.sum("copies"),
        "f1_macro": total(scores) / len(classes),
        "f1_micro": accuracy()["accuracy"],
    }


def confusion(classes: Sequence[str] = CLASSES) -> Aggregates:
    """The confusion matrix as one flat array, a row for each true class, zeros included."""
    cell = F.col("label") * len(classes) + F.col("prediction")
    return {
        "confusion": F.array(
            *(weighted_count(cell == index) for index in range(len(classes) ** 2))
        )
    }


def percentiles(
    column: str, percents: Sequence[int] = (50, 90, 99), rank_error: float = 0.001
) -> Aggregates:
    """Sketched percentiles of a column over the rows, off by at most ``rank_error`` of them, and the exact maximum."""
    sketch = F.percentile_approx(
        column, [percent / 100 for percent in percents], round(1 / rank_error)
    )
    return {
        **{f"p{percent}": sketch[index] for index, percent in enumerate(percents)},
        f"max_{column}": F.max(column),
    }
