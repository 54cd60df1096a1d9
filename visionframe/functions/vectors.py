"""Column expressions for numbers and numeric arrays. All avoid higher-order functions so that they support codegen."""

from __future__ import annotations

import math
import operator
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_finite(value: Column) -> Column:
    """Return false for NaN and infinities, which Spark orders outside all finite numbers, and null for null."""
    return F.abs(value) < math.inf


def finite_or_null(value: Column) -> Column:
    return F.when(is_finite(value), value)


def is_finite_vector(vector: Column, length: Column | int) -> Column:
    """Check that the array has exactly ``length`` elements and none is null, NaN or infinite. Never returns null."""
    # array_contains returns null instead of false when there is no match and the array contains a null.
    has_no_nan_or_null = ~F.array_contains(vector, F.lit(math.nan).cast("float"))
    is_bounded = is_finite(F.array_min(vector)) & is_finite(F.array_max(vector))
    return F.coalesce(
        (F.size(vector) == length) & has_no_nan_or_null & is_bounded, F.lit(False)
    )


def elements(vector: Column, length: int) -> list[Column]:
    """Return the first ``length`` elements as columns, with nulls where the array is null or too short."""
    return [F.get(vector, index) for index in range(length)]


def as_columns(vector: Column, names: Sequence[str]) -> list[Column]:
    """Unpack the array into one named column per element."""
    return [
        element.alias(name)
        for element, name in zip(elements(vector, len(names)), names, strict=True)
    ]


def argmax(vector: Column) -> Column:
    """Return the zero-based index of the first occurrence of the maximum."""
    return (F.array_position(vector, F.array_max(vector)) - 1).cast("int")


def total(terms: Iterable[Column]) -> Column:
    """Return the row-wise sum of the columns."""
    return reduce(operator.add, terms)


def round_half_up(value: Column, decimals: int) -> Column:
    """Round a value in 0..1 half up, avoiding the decimal string conversion that ``F.round`` performs."""
    scale = 10.0**decimals
    return F.floor(value * scale + 0.5) / scale


def floor_div(numerator: Column, denominator: Column | int) -> Column:
    """Divide a non-negative integer, rounding down, using exact integer arithmetic."""
    return F.call_function("div", numerator, F.lit(denominator))


def ceil_div(numerator: Column, denominator: Column | int) -> Column:
    """Divide a non-negative integer, rounding up, using exact integer arithmetic."""
    return floor_div(numerator + (denominator - 1), denominator)
