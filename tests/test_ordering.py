"""Test that row numbers, running aggregates and lookups are exact and that skewed groups are split across tasks."""

from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.support.compare import assert_same_rows
from visionframe.operators import keys
from visionframe.operators.ordering import (
    SLICE_COLUMN,
    number_rows,
    assign_range_slices,
    preceding_rows_window,
    split_by_group_size,
    with_preceding_max,
)

pytestmark = pytest.mark.usefixtures("scattered")


@pytest.fixture
def skewed(spark):
    """Return a DataFrame with half of its rows in one group and a tenth in the null group."""
    group = F.when(F.col("id") % 2 == 0, "hot").when(
        F.col("id") % 10 != 1, (F.col("id") % 37).cast("string")
    )
    value = F.when(
        F.col("id") % 3 != 0, F.pmod(F.xxhash64("id"), F.lit(1000)) + F.col("id")
    )
    return spark.range(3000, numPartitions=7).select(
        "id", group.alias("group"), value.alias("value")
    )


@pytest.mark.parametrize("by", [[], ["group"]])
def test_number_rows_matches_window_function(skewed, by):
    order_by = [F.desc_nulls_first("value"), "id"]
    window = Window.partitionBy(*by)
    expected = {
        "position": F.row_number().over(window.orderBy(*order_by)) - 1,
        "group_rows": F.count("*").over(window),
    }
    expected = skewed.withColumns(expected)
    assert_same_rows(
        number_rows(skewed, order_by, by).select(*expected.columns), expected
    )


def test_preceding_max_matches_window_function(skewed):
    expected = skewed.withColumn(
        "earlier_max", F.max("value").over(preceding_rows_window(["group"], ["id"]))
    )
    assert_same_rows(with_preceding_max(skewed, "value", ["id"], ["group"]), expected)


def test_large_groups_require_high_row_count_and_share(spark):
    df = spark.range(900_000).selectExpr("if(id % 3 = 0, NULL, id % 100) AS group")
    splits = split_by_group_size(df, ["group"])
    assert (splits["large"].distinct().collect(), splits["small"].count()) == (
        [(None,)],
        600_000,
    )
    assert list(split_by_group_size(df.limit(900), ["group"])) == ["small"]
    assert list(split_by_group_size(df, [])) == ["large"]


def test_skewed_group_spans_multiple_slices(skewed):
    sliced_rows = assign_range_slices(skewed, ["group", "id"]).collect()
    assert len({row[SLICE_COLUMN] for row in sliced_rows if row.group == "hot"}) >= 3


@pytest.mark.parametrize("wide", [False, True])
@pytest.mark.parametrize("how", ["left", "inner"])
def test_lookup_matches_plain_join_when_only_some_duplicate_keys_are_salted(
    skewed, monkeypatch, how, wide
):
    monkeypatch.setattr(keys, "SALTED_KEYS", 3)
    monkeypatch.setattr(keys, "ROWS_PER_SALT", 4)
    manifest_df = skewed.select(
        F.col("id").alias("line_no"), F.col("group").alias("image_id")
    )
    lookup_df = (
        manifest_df.filter("image_id != '5'")
        .groupBy("image_id")
        .agg(F.max("line_no").alias("last"))
    )
    expected = manifest_df.join(lookup_df, "image_id", how).select(
        "line_no", "image_id", "last"
    )
    assert_same_rows(
        keys.lookup_by_image_id(manifest_df, lookup_df, how, wide=wide), expected
    )


@pytest.mark.parametrize("image_id", ["hot", None])
def test_lookup_spreads_skewed_key_across_partitions(spark, image_id):
    manifest_df = spark.range(3000).select(
        F.col("id").alias("line_no"), F.lit(image_id).cast("string").alias("image_id")
    )
    lookup_df = spark.createDataFrame(
        [("hot", b"pixels")], "image_id string, rgb binary"
    )
    partition_sizes = Counter(
        keys.lookup_by_image_id(manifest_df, lookup_df, wide=True)
        .select(F.spark_partition_id(), "rgb")
        .collect()
    )
    assert max(partition_sizes.values()) < 3000 / 3


@pytest.mark.parametrize(
    "exceeded", [[], ["MAX_PUSHED_KEYS"], ["MAX_PUSHED_KEYS", "MAX_BROADCAST_BYTES"]]
)
def test_key_filter_is_consistent_across_predicate_broadcast_and_salted_join(
    skewed, monkeypatch, exceeded
):
    for limit in exceeded:
        monkeypatch.setattr(keys, limit, 0)
    expected = skewed.filter(F.col("group").isin("hot", "7"))
    assert_same_rows(keys.build_key_filter(expected.select("group"))(skewed), expected)


def test_content_hash_depends_on_rows_but_not_row_order(spark):
    df = spark.range(100)
    assert keys.content_hash(df) == keys.content_hash(df.repartition(7))
    assert (
        len(
            {
                keys.content_hash(variant_df)
                for variant_df in (df, df.union(df), spark.range(1, 101))
            }
        )
        == 3
    )
