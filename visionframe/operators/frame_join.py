"""Join manifest lines to frames, which are thousands of times larger, while shuffling as little pixel data as possible."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visionframe.operators import keys
from visionframe.operators.bloom import BloomFilter
from visionframe.runtime import materialize

# Maximum join fan-out per frame that a task can handle without becoming a straggler.
MAX_LINES_PER_FRAME = 1_000


def join_frames(
    lines_df: DataFrame,
    frames_df: DataFrame,
    keep_unmatched: bool = False,
    buckets: int | None = None,
) -> DataFrame:
    """Join each line (``line_no``, ``image_id``) to the single row of ``frames_df`` with the same id.

    The join strategy depends on the estimated size of the lines. If they are small, they are broadcast; otherwise, if
    the frames are bucketed by id, the lines are repartitioned to match ``buckets``. In both cases only frames with a
    hot key (more than ``MAX_LINES_PER_FRAME`` lines) are moved, by replicating them to the tasks that hold their lines.
    With large lines and no buckets, a Bloom filter on the ids drops unreferenced frames on the map side, and the rest
    are shuffled in a salted join.
    """
    keyed_lines_df = lines_df.dropna(subset="image_id")
    is_hot = F.col("n") > MAX_LINES_PER_FRAME
    key_stats_df = materialize(
        keyed_lines_df.groupBy("image_id").agg(
            F.count("*").alias("n"),
            F.sum(keys.estimate_row_bytes(lines_df)).alias("size"),
        )
    )
    # For a hot key, only the id is broadcast, not its lines.
    bytes_per_key = F.when(is_hot, F.col("size") / F.col("n")).otherwise(F.col("size"))
    n_keys, n_hot_keys, broadcast_bytes = (
        value or 0
        for value in key_stats_df.agg(
            F.count("*"), F.count_if(is_hot), F.sum(bytes_per_key)
        ).first()
    )
    can_broadcast = broadcast_bytes <= keys.MAX_BROADCAST_BYTES
    if not (can_broadcast or buckets):
        id_hash = F.xxhash64("image_id")
        filtered_frames_df = BloomFilter.of(key_stats_df.select(id_hash), n_keys).keep(
            frames_df, id_hash
        )
        return keys.lookup_by_image_id(
            lines_df,
            filtered_frames_df,
            "left" if keep_unmatched else "inner",
            wide=True,
        )

    result_dfs = []
    if n_hot_keys:
        hot_keys_df = key_stats_df.filter(is_hot).select("image_id")
        filter_to_hot_keys = keys.build_key_filter(hot_keys_df)
        result_dfs.append(
            keys.lookup_by_image_id(
                filter_to_hot_keys(keyed_lines_df),
                filter_to_hot_keys(frames_df),
                "inner",
                wide=True,
            )
        )
        keyed_lines_df = keys.build_key_filter(hot_keys_df, "left_anti")(keyed_lines_df)
    # Use a hash join, since a sort-merge join would sort the pixel data and spill it to disk.
    build_side_df = (
        F.broadcast(keyed_lines_df)
        if can_broadcast
        else keyed_lines_df.repartition(buckets, "image_id").hint("shuffle_hash")
    )
    result_dfs.append(frames_df.join(build_side_df, "image_id"))
    if keep_unmatched:
        result_dfs.append(
            _find_unmatched_lines(
                lines_df,
                frames_df.select("image_id"),
                key_stats_df if can_broadcast else None,
            )
        )
    return keys.union_by_name(result_dfs).select(
        *dict.fromkeys([*lines_df.columns, *frames_df.columns])
    )


def _find_unmatched_lines(
    lines_df: DataFrame, frame_ids_df: DataFrame, broadcast_ids_df: DataFrame | None
) -> DataFrame:
    """Return the lines with no matching frame, scanning only the frames' id column.

    ``broadcast_ids_df`` holds the lines' image ids, or is None if they are too large to broadcast.
    """
    if broadcast_ids_df is None:
        return keys.lookup_by_image_id(lines_df, frame_ids_df, "left_anti")
    matched_ids_df = frame_ids_df.join(
        F.broadcast(broadcast_ids_df), "image_id", "left_semi"
    )
    return lines_df.join(F.broadcast(matched_ids_df), "image_id", "left_anti")
