"""Conversions between one-hot columns, class indices and class names."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from visionframe.defaults import CLASSES
from visionframe.functions.vectors import argmax


def decode_label(classes: Sequence[str] = CLASSES) -> Column:
    """Return the argmax of the class columns (first on ties). Nulls count as 0, so every row gets a label."""
    return argmax(F.array(*(F.coalesce(F.col(name), F.lit(0)) for name in classes)))


def is_one_hot(classes: Sequence[str] = CLASSES) -> Column:
    """Check that exactly one class column is 1 and all others are 0."""
    return F.sort_array(F.array(*classes)) == F.lit([0] * (len(classes) - 1) + [1])


def is_valid_label(label: Column, classes: Sequence[str] = CLASSES) -> Column:
    return label.between(0, len(classes) - 1)


def class_name(label: Column, classes: Sequence[str] = CLASSES) -> Column:
    """Return the class name for a class index, or null if the index is out of range."""
    return F.get(F.lit(list(classes)), label)


def one_hot(label: Column, classes: Sequence[str] = CLASSES) -> list[Column]:
    """One-hot encode the label as one column per class, including classes absent from the data."""
    return [
        (label == index).cast("double").alias(name)
        for index, name in enumerate(classes)
    ]
