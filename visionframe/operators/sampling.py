"""Train/validation splitting and batch assignment for manifest lines."""

from __future__ import annotations

import math
from collections.abc import Mapping
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visionframe.defaults import BATCH_SIZE, EPOCHS, SEED, VALID_FRACTION, WARMUP_EPOCHS
from visionframe.functions.draws import uniform
from visionframe.functions.vectors import ceil_div, floor_div
from visionframe.operators.manifests import union_manifests
from visionframe.operators.ordering import number_rows_randomly, number_rows


def allocate_validation_quotas(
    class_sizes: Mapping[int, int], valid_fraction: Fraction = VALID_FRACTION
) -> dict[int, int]:
    """Allocate ``valid_fraction`` of all rows, rounded up, across classes using the largest-remainder method."""
    total_rows = sum(class_sizes.values())
    valid_rows = math.ceil(valid_fraction * total_rows)
    exact_quotas = {
        label: Fraction(valid_rows * size, total_rows)
        for label, size in class_sizes.items()
    }
    unallocated_rows = valid_rows - sum(map(math.floor, exact_quotas.values()))
    rounded_up_labels = sorted(
        exact_quotas, key=lambda label: (-(exact_quotas[label] % 1), label)
    )[:unallocated_rows]
    return {
        label: math.floor(quota) + (label in rounded_up_labels)
        for label, quota in exact_quotas.items()
    }


def stratified_split(
    manifest_df: DataFrame, valid_fraction: Fraction = VALID_FRACTION, seed: int = SEED
) -> DataFrame:
    """Add a random ``split`` (``train`` or ``valid``) with exactly ``valid_quota`` validation rows per label.

    ``sampleBy`` and ``randomSplit`` only approximate the target sizes, which matters for rare classes. Instead, each
    label's rows are ranked by a hash and the first rows fill its quota. Only one count per class is collected.
    """
    quotas = allocate_validation_quotas(
        dict(manifest_df.groupBy("label").count().collect()), valid_fraction
    )
    quota_array = F.lit(
        [quotas.get(label, 0) for label in range(max(quotas, default=0) + 1)]
    )
    quota = F.get(quota_array, F.col("label")).cast("bigint")
    ranked_df = number_rows_randomly(
        manifest_df,
        uniform("split", F.col("line_no"), seed=seed),
        "line_no",
        by=["label"],
    )
    split = F.when(F.col("position") < quota, "valid").otherwise("train")
    return ranked_df.select(
        *manifest_df.columns, quota.alias("valid_quota"), split.alias("split")
    )


def stratified_folds(
    df: DataFrame, num_folds: int, key: str = "line_no", seed: int = SEED
) -> DataFrame:
    """Add a random zero-based ``fold``, such that each ``label``'s row count differs by at most one across folds."""
    if num_folds < 2:
        raise ValueError("Cross-validation needs at least two folds.")
    ranked_df = number_rows_randomly(
        df, uniform("folds", F.col(key), seed=seed), key, by=["label"]
    )
    # Offset the starting fold by label so that remainder rows do not all go to the first fold.
    return ranked_df.select(
        *df.columns,
        ((F.col("position") + F.col("label")) % num_folds).cast("int").alias("fold"),
    )


def systematic_split(manifest_df: DataFrame, interval: int = 5) -> DataFrame:
    """Add a deterministic ``split``: within each label, in line order, every ``interval``-th row is ``valid``."""
    split = F.when((F.col("position") + 1) % interval == 0, "valid").otherwise("train")
    return number_rows(manifest_df, ["line_no"], by=["label"]).select(
        *manifest_df.columns, split.alias("split")
    )


def split_sizes(
    train_df: DataFrame,
    test_df: DataFrame,
    valid_fraction: Fraction = VALID_FRACTION,
    batch_size: int = BATCH_SIZE,
    epochs: int = EPOCHS,
    warmup_epochs: int = WARMUP_EPOCHS,
) -> DataFrame:
    """Return row and batch counts for the train, valid and test splits, plus total and warmup steps for training."""
    counts_df = union_manifests(train_df.select(), test_df.select()).agg(
        F.count_if(F.col("manifest") == "train").alias("labelled"),
        F.count_if(F.col("manifest") == "test").alias("test"),
    )
    valid_rows = ceil_div(
        F.col("labelled") * valid_fraction.numerator, valid_fraction.denominator
    )
    sizes_df = counts_df.select(
        (F.col("labelled") - valid_rows).alias("train"),
        valid_rows.alias("valid"),
        "test",
    )
    n_rows = F.col("n_rows")
    is_train = F.col("split") == "train"
    return sizes_df.unpivot([], sizes_df.columns, "split", "n_rows").withColumns(
        {
            "n_batches": ceil_div(n_rows, batch_size),
            "last_batch_rows": F.when(n_rows > 0, (n_rows - 1) % batch_size + 1)
            .otherwise(0)
            .cast("int"),
            "total_steps": F.when(is_train, floor_div(n_rows * epochs, batch_size)),
            "warmup_steps": F.when(is_train, n_rows * warmup_epochs / batch_size),
        }
    )


def assign_shuffled_batches(
    manifest_df: DataFrame,
    epochs: range = range(EPOCHS),
    batch_size: int = BATCH_SIZE,
    seed: int = SEED,
) -> DataFrame:
    """Return one row per ``epoch`` and manifest line, with its position and batch in that epoch's global shuffle."""
    exploded_df = manifest_df.select(F.explode(F.lit(list(epochs))).alias("epoch"), "*")
    shuffle_key = uniform("shuffle", F.col("epoch"), F.col("line_no"), seed=seed)
    return _with_batch_columns(
        number_rows_randomly(exploded_df, shuffle_key, "line_no", by=["epoch"]),
        exploded_df.columns,
        batch_size,
    )


def assign_ordered_batches(
    manifest_df: DataFrame, batch_size: int = BATCH_SIZE
) -> DataFrame:
    """Assign each row a consecutive position and a batch, in manifest order."""
    return _with_batch_columns(
        number_rows(manifest_df, ["line_no"]), manifest_df.columns, batch_size
    )


def _with_batch_columns(
    numbered_df: DataFrame, columns: list[str], batch_size: int
) -> DataFrame:
    batch_id = floor_div(F.col("position"), batch_size)
    batch_rows = F.least(F.lit(batch_size), F.col("group_rows") - batch_id * batch_size)
    return numbered_df.select(
        *columns,
        "position",
        batch_id.alias("batch_id"),
        batch_rows.cast("int").alias("batch_rows"),
    )
