"""Deterministic, size-bounded sampling of labelled rows for training the small classifiers."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visionframe.functions.draws import uniform
from visionframe.operators import keys
from visionframe.runtime import materialize


def draw_balanced_sample(
    df: DataFrame, max_rows: int, max_bytes: float = math.inf
) -> tuple[DataFrame, DataFrame]:
    """Return a randomly ordered sample stratified by ``label``, and the sampling ``rate`` of each ``label``.

    Each label gets an equal quota of both limits and is included in full if it fits. There may be any number of labels,
    even more than the sample has rows. ``max_rows`` is a hard limit. ``max_bytes`` applies if there is a ``text``
    column and holds in expectation; any single text that exceeds it is excluded. Sampling is based on a row hash, so it
    is independent of partitioning, and duplicate rows are sampled at most once. Rows containing nulls are dropped.
    """
    text_bytes = F.octet_length("text") if "text" in df.columns else F.lit(0)
    valid_df = df.dropna().filter(text_bytes <= max_bytes)
    totals = materialize(
        valid_df.groupBy("label").agg(
            F.count("*").alias("rows"), F.sum(text_bytes).alias("bytes")
        )
    )
    num_labels, table_bytes = totals.agg(
        F.count("*"), F.coalesce(F.sum(keys.estimate_row_bytes(totals)), F.lit(0))
    ).first()
    limits = {"rows": max_rows, "bytes": max_bytes}
    max_rates = (
        F.try_divide(F.lit(limit / max(num_labels, 1)), name)
        for name, limit in limits.items()
    )
    rates_df = totals.select("label", F.least(F.lit(1.0), *max_rates).alias("rate"))
    if table_bytes <= keys.MAX_BROADCAST_BYTES:
        joined_df = valid_df.join(F.broadcast(rates_df), "label")
    else:
        joined_df = keys.salted_join(valid_df, rates_df, ["label"], "inner", df.columns)
    sample_key = uniform("sample", *map(F.col, df.columns)) / F.col("rate")
    return (
        joined_df.filter(sample_key < 1)
        .distinct()
        .orderBy(sample_key)
        .limit(max_rows)
        .select(*df.columns),
        rates_df,
    )
