"""Check that manifest-to-frame joins match a plain join and shuffle no more pixel data than expected."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import awkward as made_up
from tests.support.compare import assert_same_rows, executed_plan, count_shuffled_rows
from visionframe.operators import bloom, frame_join, keys
from visionframe.operators.bloom import BloomFilter, probe_bloom_filter
from visionframe.operators.frame_join import join_frames
from visionframe.operators.manifests import narrowed_to
from visionframe.plans import images, scoring
from visionframe.sources import bucketed_frames
from visionframe.sources.bucketed_frames import (
    write_bucketed_frames,
    read_bucketed_frames,
    update_bucketed_frames,
)

pytestmark = pytest.mark.usefixtures("scattered")

# The hot key has 334 manifest lines, and its frame is replicated once per 64 lines.
HOT_KEY_COPIES = 6


@pytest.fixture
def frames(spark):
    return spark.range(20_000).selectExpr(
        "string(id) image_id", "binary(sha1(string(id))) pixels"
    )


@pytest.fixture
def lines(spark):
    """Return a manifest with 600 matching ids (one hot key on a third of the lines), plus unmatched and null ids."""
    id_expr = (
        "CASE WHEN id % 3 = 0 THEN 7 WHEN id < 900 THEN id WHEN id < 950 THEN -id END"
    )
    return spark.range(1_000).selectExpr("id line_no", f"string({id_expr}) image_id")


def reference_join(lines, frames, how):
    return lines.join(frames, "image_id", how).select("line_no", "image_id", "pixels")


@pytest.mark.parametrize("how", ["inner", "left"])
def test_small_manifest_shuffles_no_pixels(lines, frames, how):
    joined_df = join_frames(lines, frames, keep_unmatched=how == "left")
    assert count_shuffled_rows(joined_df, "pixels") == 0
    assert_same_rows(joined_df, reference_join(lines, frames, how))


def test_large_manifest_shuffles_only_referenced_frames(lines, frames, monkeypatch):
    monkeypatch.setattr(keys, "MAX_BROADCAST_BYTES", 100)
    joined_df = join_frames(lines, frames, keep_unmatched=True)
    assert 600 <= count_shuffled_rows(joined_df, "pixels") < 650
    assert_same_rows(joined_df, reference_join(lines, frames, "left"))


def test_skewed_manifest_shuffles_only_hot_key_and_spreads_it_across_partitions(
    lines, frames, monkeypatch
):
    monkeypatch.setattr(frame_join, "MAX_LINES_PER_FRAME", 100)
    joined_df = join_frames(lines, frames, keep_unmatched=True)
    assert count_shuffled_rows(joined_df, "pixels") == HOT_KEY_COPIES
    assert_same_rows(joined_df, reference_join(lines, frames, "left"))
    row_partitions = joined_df.select("image_id", F.spark_partition_id()).collect()
    assert (
        len(
            {
                partition_id
                for image_id, partition_id in row_partitions
                if image_id == "7"
            }
        )
        > 2
    )


@pytest.mark.parametrize(
    ("how", "most_lines", "moved"), [("inner", 1_000, 0), ("left", 100, HOT_KEY_COPIES)]
)
def test_bucketed_join_shuffles_no_frames_except_hot_keys(
    lines, frames, tmp_path, monkeypatch, how, most_lines, moved
):
    monkeypatch.setattr(keys, "MAX_BROADCAST_BYTES", 100)
    monkeypatch.setattr(frame_join, "MAX_LINES_PER_FRAME", most_lines)
    store = write_bucketed_frames(frames, str(tmp_path), bucket_bytes=12_000)
    joined_df = join_frames(lines, store.frames, how == "left", store.buckets)
    assert count_shuffled_rows(
        joined_df, "pixels"
    ) == moved and "ShuffledHashJoin" in executed_plan(joined_df)
    assert_same_rows(joined_df, reference_join(lines, frames, how))
    assert len(list(tmp_path.glob("*/frames/*.parquet"))) == store.buckets >= 67


def test_bucketed_write_replaces_all_frames_and_leaves_catalog_unchanged(
    spark, frames, tmp_path
):
    output = f"{tmp_path}/it's 100% full"
    tables_before = spark.catalog.listTables()
    first_version = write_bucketed_frames(frames, output)
    assert write_bucketed_frames(frames.limit(0), output).frames.isEmpty()
    assert read_bucketed_frames(spark.newSession(), output).frames.isEmpty()
    assert_same_rows(first_version.frames, frames)
    assert spark.catalog.listTables() == tables_before


@pytest.mark.parametrize("folder", ["awkward", "empty"])
def test_bucketed_labelled_images_match_unbucketed(spark, request, monkeypatch, folder):
    tables = request.getfixturevalue(folder)
    expected_df = images.labelled_images(spark, tables)
    monkeypatch.setattr(keys, "MAX_BROADCAST_BYTES", 100)
    labelled_df = images.labelled_images_bucketed(spark, tables)
    assert count_shuffled_rows(labelled_df, "pixels") == 0
    assert_same_rows(labelled_df, expected_df)


def make_frames(spark, ids, pixels="x"):
    return spark.range(ids.start, ids.stop, 1, 1).selectExpr(
        "string(id) image_id", f"binary('{pixels}') pixels"
    )


def test_updated_buckets_match_reference_dict_and_join_without_pixel_shuffle(
    spark, lines, tmp_path, monkeypatch
):
    monkeypatch.setattr(keys, "MAX_BROADCAST_BYTES", 100)
    write_bucketed_frames(make_frames(spark, range(100), "first"), str(tmp_path))
    expected = dict.fromkeys(map(str, range(100)), b"first")
    for pixels, upsert_ids, delete_ids in [
        ("second", range(80, 120), range(20)),
        ("third", range(10, 90), range(85, 110)),
    ]:
        store = update_bucketed_frames(
            make_frames(spark, upsert_ids, pixels),
            str(tmp_path),
            make_frames(spark, delete_ids),
        )
        expected = {
            key: value for key, value in expected.items() if int(key) not in delete_ids
        }
        expected |= dict.fromkeys(map(str, upsert_ids), pixels.encode())
    assert sorted(store.frames.collect()) == sorted(expected.items())
    assert spark.read.parquet(f"{tmp_path}/000003-changes/frames").count() == len(
        upsert_ids
    ) + len(delete_ids)

    joined_df = join_frames(lines, store.frames, True, store.buckets)
    assert count_shuffled_rows(joined_df, "pixels") == 0
    assert sorted(joined_df.collect()) == [
        (*line, expected.get(line.image_id)) for line in lines.collect()
    ]


@pytest.mark.parametrize(
    ("most_layers", "bucket_bytes"),
    [(1, 2), (16, 1)],
    ids=["many layers", "large update"],
)
def test_compaction_rebuckets_store_by_size(
    spark, tmp_path, monkeypatch, most_layers, bucket_bytes
):
    monkeypatch.setattr(bucketed_frames, "MAX_CHANGE_LAYERS", most_layers)
    num_frames = (
        2 * write_bucketed_frames(make_frames(spark, range(2)), str(tmp_path)).buckets
    )
    update_bucketed_frames(make_frames(spark, range(2, 5), "old"), str(tmp_path))
    upserts_df = make_frames(spark, range(2, num_frames + 1))
    deletes_df = make_frames(spark, range(1))
    compacted = update_bucketed_frames(
        upserts_df, str(tmp_path), deletes_df, bucket_bytes
    )
    assert (
        compacted.buckets == num_frames // bucket_bytes
        and executed_plan(compacted.frames).count("FileScan") == 1
    )
    assert_same_rows(compacted.frames, make_frames(spark, range(1, num_frames + 1)))


@pytest.mark.parametrize(
    "bucket_bytes", [1, 1_000], ids=["written anew", "one more layer"]
)
def test_update_computes_each_frame_once(spark, tmp_path, bucket_bytes):
    row_counter = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            row_counter.add(len(batch))
            yield batch

    write_bucketed_frames(make_frames(spark, range(5), "old"), str(tmp_path))
    frames = make_frames(spark, range(12))
    store = update_bucketed_frames(
        frames.mapInArrow(count_rows, frames.schema), str(tmp_path), None, bucket_bytes
    )
    assert_same_rows(store.frames, frames)
    assert row_counter.value == 12


def test_failed_update_leaves_store_unchanged(spark, tmp_path):
    frames = make_frames(spark, range(5))
    with pytest.raises(FileNotFoundError):
        update_bucketed_frames(frames, str(tmp_path))
    write_bucketed_frames(frames, str(tmp_path))
    with pytest.raises(Exception, match="unreadable"):
        update_bucketed_frames(
            frames.withColumn("pixels", F.raise_error("unreadable")),
            str(tmp_path),
            frames,
        )
    assert_same_rows(read_bucketed_frames(spark, str(tmp_path)).frames, frames)


def test_refreshed_buckets_prefer_photo_and_fall_back_to_stored_frame(
    spark, awkward, monkeypatch
):
    photos, expected = made_up.rgb_photos(), {}
    for row in images.labelled_images(spark, awkward).collect():
        has_photo = row.image_id in photos
        expected[row.line_no] = (
            ("ok", photos[row.image_id].tobytes())
            if has_photo
            else (row.status, row.rgb)
        )
    monkeypatch.setattr(keys, "MAX_BROADCAST_BYTES", 100)
    labelled_df = images.labelled_images_refreshed(spark, awkward)
    assert count_shuffled_rows(labelled_df, "pixels") == 0
    assert sorted(
        (row.line_no, (row.status, row.rgb)) for row in labelled_df.collect()
    ) == sorted(expected.items())


def test_prefilter_by_large_manifest_keeps_all_matches_without_pixel_shuffle(
    lines, frames, monkeypatch
):
    monkeypatch.setattr(keys, "MAX_BROADCAST_BYTES", 100)
    filtered_df = narrowed_to(frames, lines)
    assert count_shuffled_rows(filtered_df, "pixels") == 0
    filtered_ids, matched_ids = (
        {row.image_id for row in df.collect()}
        for df in (filtered_df, reference_join(lines, frames, "inner"))
    )
    assert matched_ids <= filtered_ids and len(filtered_ids) < len(matched_ids) + 50


@pytest.mark.parametrize("query", [scoring.validate_checkpoint, scoring.class_saliency])
def test_prefilter_false_positives_do_not_change_results(
    spark, awkward, monkeypatch, query
):
    expected = query(spark, awkward).toArrow()
    monkeypatch.setattr(scoring, "narrowed_to", lambda frames, lines: frames)
    assert_same_rows(query(spark, awkward), expected)


def test_manifest_join_queries_shuffle_no_pixels(spark, awkward, monkeypatch):
    monkeypatch.setattr(scoring, "publish_wide", lambda maps, output: maps)
    for query in (images.labelled_images, scoring.saliency_maps):
        assert count_shuffled_rows(query(spark, awkward), "pixels") == 0


@pytest.mark.parametrize(
    ("max_bytes", "most_strangers"), [(bloom.MAX_FILTER_BYTES, 0.01), (8_192, 0.4)]
)
def test_bloom_filter_has_no_false_negatives_in_spark_or_numpy(
    spark, monkeypatch, max_bytes, most_strangers
):
    monkeypatch.setattr(bloom, "MAX_FILTER_BYTES", max_bytes)
    df = spark.range(40_000).withColumn("hash", F.xxhash64("id"))
    bloom_filter = BloomFilter.of(df.filter("id < 20000").select("hash"), 20_000)
    matched_ids = sorted(
        row.id for row in bloom_filter.keep(df, F.col("hash")).collect()
    )
    assert (
        matched_ids[:20_000] == list(range(20_000))
        and len(matched_ids) - 20_000 < most_strangers * 20_000
    )
    bits = bloom_filter.to_array()
    hashes = np.array([row.hash for row in df.collect()]).view(np.uint64)
    assert (
        probe_bloom_filter(bits, hashes).tolist() == matched_ids
        and bits.nbytes <= max_bytes
    )
