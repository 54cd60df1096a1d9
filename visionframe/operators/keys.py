"""Skew-resistant helpers for joining, filtering and deduplicating by key."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from visionframe.functions.vectors import ceil_div
from visionframe.operators.bloom import BloomFilter
from visionframe.runtime import get_target_partitions

ROWS_PER_SALT = 64
SALTED_KEYS = 10_000
MAX_PUSHED_KEYS = 256
MAX_BROADCAST_BYTES = 64 << 20
MAX_RESCANS = 8

RowFilter = Callable[[DataFrame], DataFrame]


def get_latest_records(
    df: DataFrame, keys: Sequence[str], timestamp_col: str
) -> DataFrame:
    """Return the latest record per key. Uses an aggregate, not a window, so duplicates are combined map-side."""
    value_cols = [name for name in df.columns if name not in (*keys, timestamp_col)]
    latest = df.groupBy(*keys).agg(
        *(F.max_by(name, timestamp_col).alias(name) for name in value_cols),
        F.max(timestamp_col).alias(timestamp_col),
    )
    return latest.select(*df.columns)


def salted_join(
    skewed_df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str,
    salt_cols: Sequence[str],
    *,
    wide: bool = False,
) -> DataFrame:
    """Join a table with skewed keys to a lookup table that has one row per key.

    Rows with a hot key are salted by a hash of ``salt_cols``, and the matching lookup row is replicated for each salt.
    Only the list of the ``SALTED_KEYS`` most frequent keys is broadcast; other keys are too rare to cause skew and join
    unsalted. Rows with a null key never match, but are salted too.

    Set ``wide`` if ``lookup_df`` contains pixel data. It is then never broadcast, and the result keeps enough
    partitions for the expensive downstream stage even when it is small.
    """
    keys, num_partitions = list(keys), get_target_partitions(skewed_df.sparkSession)
    max_salts = F.lit(4 * num_partitions)
    hot_keys = F.broadcast(
        skewed_df.dropna(subset=keys)
        .groupBy(*keys)
        .count()
        .filter(F.col("count") > ROWS_PER_SALT)
        .orderBy(F.desc("count"), *keys)
        .limit(SALTED_KEYS)
        .select(
            *keys,
            F.least(ceil_div(F.col("count"), ROWS_PER_SALT), max_salts).alias("_salts"),
        )
    )
    num_salts = F.coalesce("_salts", F.lit(1))
    num_left_salts = F.coalesce(
        *(F.when(F.col(key).isNull(), max_salts) for key in keys), num_salts
    )
    left = skewed_df.join(hot_keys, keys, "left").withColumn(
        "_salt", F.pmod(F.xxhash64(*salt_cols), num_left_salts)
    )
    right = lookup_df.join(hot_keys, keys, "left").withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    if wide:
        left = left.repartition(num_partitions, *keys, "_salt")
        right = right.repartition(num_partitions, *keys, "_salt").hint("merge")
    lookup_cols = [name for name in lookup_df.columns if name not in keys]
    return left.join(right, [*keys, "_salt"], how).select(
        *skewed_df.columns, *lookup_cols
    )


def lookup_by_image_id(
    lines: DataFrame, lookup_df: DataFrame, how: str = "left", *, wide: bool = False
) -> DataFrame:
    """Join manifest lines to ``lookup_df`` on ``image_id``, salting by ``line_no``."""
    return salted_join(lines, lookup_df, ["image_id"], how, ["line_no"], wide=wide)


def build_key_filter(
    keys: DataFrame, how: str = "left_semi", *, exact: bool = True
) -> RowFilter:
    """Build a function that semi-joins any table to ``keys`` on all columns of ``keys``.

    The strategy depends on the size of the key set, which is computed eagerly. A few values of a single column become
    a pushdown predicate, letting Parquet skip row groups. Larger sets are broadcast if they fit. Beyond that, a Bloom
    filter drops most non-matching rows before a salted join. With ``exact=False`` that join is skipped, which avoids a
    shuffle but leaves some false positives. Pass ``left_anti`` as ``how`` to keep only the non-matching rows.
    """
    distinct_keys = keys.distinct()
    key_cols = keys.columns
    [(num_keys, size_bytes)] = distinct_keys.agg(
        F.count("*"), F.coalesce(F.sum(estimate_row_bytes(keys)), F.lit(0))
    ).collect()
    if len(key_cols) == 1 and num_keys <= MAX_PUSHED_KEYS:
        values = [value for (value,) in distinct_keys.collect()]
        is_match = F.col(*key_cols).isin(values)
        return lambda table: table.filter(
            is_match if how == "left_semi" else ~is_match.eqNullSafe(True)
        )
    if size_bytes <= MAX_BROADCAST_BYTES:
        return lambda table: table.join(
            F.broadcast(distinct_keys), key_cols, how
        ).select(*table.columns)
    key_hash = F.xxhash64(*(F.col(name).cast("string") for name in key_cols))
    bloom = (
        BloomFilter.of(distinct_keys.select(key_hash), num_keys)
        if how == "left_semi"
        else None
    )
    if bloom and not exact:
        return lambda table: bloom.keep(table, key_hash)

    def filter_with_join(table: DataFrame) -> DataFrame:
        return salted_join(
            bloom.keep(table, key_hash) if bloom else table,
            distinct_keys,
            key_cols,
            how,
            table.columns,
        )

    return filter_with_join


def estimate_row_bytes(table: DataFrame) -> Column:
    """Return a conservative estimate of each row's broadcast size in bytes."""
    string_cols = (F.col(name).cast("string") for name in table.columns)
    return F.octet_length(F.concat_ws("", *string_cols)) + 32 * len(table.columns)


def parallelize_scan(scan: DataFrame, key: str) -> DataFrame:
    """Increase the parallelism of a file scan that has too few partitions for the cores, without a shuffle.

    Each partition is read by up to ``MAX_RESCANS`` tasks, each keeping one hash bucket of ``key``. Scans with enough
    partitions are returned unchanged.
    """
    cores = scan.sparkSession.sparkContext.defaultParallelism
    num_buckets = min(cores // max(scan.rdd.getNumPartitions(), 1), MAX_RESCANS)
    bucket = F.pmod(F.xxhash64(key), F.lit(num_buckets))
    return (
        union_by_name([scan.filter(bucket == i) for i in range(num_buckets)])
        if num_buckets > 1
        else scan
    )


def union_by_name(parts: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), parts)


def content_hash(*tables: DataFrame) -> str:
    """Return a checksum that changes when rows are inserted, updated or deleted, but is independent of row order."""
    hashes = union_by_name(
        [
            table.select(F.xxhash64(*table.columns).cast("decimal(20)").alias("hash"))
            for table in tables
        ]
    )
    return "{}:{}".format(*hashes.agg(F.count("*"), F.sum("hash")).first())
