"""Pack document pieces into as few training sequences as possible without splitting them further.

Packing patterns are fitted to the length histogram only (see :mod:`visionframe.llm.patterns`). Each piece is then
assigned to a sequence based on its rank by length.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from visionframe.llm.patterns import choose_patterns
from visionframe.llm.tokens import tokenize_pieces
from visionframe.operators.ordering import number_rows
from visionframe.runtime import materialize, ship_package

_SLOT_COLUMNS = ("stretch", "length", "first_sequence", "pieces_each", "repeats")


def pack_pieces(
    pieces: DataFrame,
    max_tokens: int = 2048,
    order_col: str | None = None,
    num_buckets: int = 8,
) -> DataFrame:
    """Pack rows by ``length``, adding a ``sequence_id`` and an ``offset`` within it, both contiguous from 0.

    To preserve a curriculum, pass a numeric column as ``order_col``. Its range is split into ``num_buckets``
    equal-width buckets that are packed independently, and sequences are numbered in the order of their first pieces,
    nulls first.

    Every row is packed exactly once, including duplicates, and the result is independent of partitioning. Other columns
    are passed through; existing ``sequence_id`` and ``offset`` columns are overwritten. Raises ``ValueError`` if a
    length is null or outside 1..``max_tokens``. Empty input returns an empty result.
    """
    length = F.col("length")
    rows = materialize(
        pieces.drop("sequence_id", "offset").select(
            F.struct("*").alias("piece"),
            F.when(length.between(1, max_tokens), length.cast("long")).alias("length"),
            (F.col(order_col) if order_col else F.lit(0)).cast("double").alias("turn"),
            F.xxhash64("*").alias("draw"),
            F.monotonically_increasing_id().alias("copy"),
        )
    )
    num_invalid, min_order, max_order = rows.agg(
        F.count_if(length.isNull()), F.min("turn"), F.max("turn")
    ).first()
    if num_invalid:
        raise ValueError(
            f"{num_invalid} pieces have no length between 1 and {max_tokens}."
        )
    fraction = F.coalesce(
        F.try_divide(F.col("turn") - min_order, F.lit(max_order) - min_order),
        F.lit(0.0),
    )

    # Compute assignments from the lengths only, so the payload columns are shuffled just once.
    lengths = rows.drop("piece").withColumn(
        "stretch", F.least(F.floor(fraction * num_buckets), F.lit(num_buckets - 1))
    )
    ranked = number_rows(lengths, ["stretch", "length", "draw", "copy"])
    assigned = ranked.withColumn(
        "sequence_id",
        _sequence_id_from_rank(lengths, max_tokens, num_buckets if order_col else 1),
    )
    window = (
        Window.partitionBy("sequence_id")
        .orderBy(F.desc("position"))
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    assignments = assigned.select(
        "copy",
        "turn",
        "sequence_id",
        (F.sum(length).over(window) - length).alias("offset"),
    )
    return rows.join(
        _renumber_sequences(assignments) if order_col else assignments, "copy"
    ).select("piece.*", "sequence_id", "offset")


def pack_stream(
    docs: DataFrame, tokenizer_path: str, max_tokens: int = 2048, num_buckets: int = 8
) -> DataFrame:
    """Tokenize and pack a document table so that the sequences follow the row order of its files.

    A range-sorted curriculum is stored in this order. Returns the columns of ``tokenize_pieces`` and
    :func:`pack_pieces`, plus the row's zero-based ``position`` in the stream and its ``epoch``, the number of earlier
    rows with the same ``doc_id``. Edge cases are handled as in those two functions.
    """
    file_name = F.input_file_name()
    origin_fields = (
        F.length(file_name),
        file_name,
        F.input_file_block_start(),
        F.monotonically_increasing_id(),
    )
    origin = F.struct(*origin_fields).cast(
        "struct<name_length: int, file: string, block_start: long, row: long>"
    )
    rows = docs.select("doc_id", "text", origin.alias("origin"))
    pieces = materialize(
        tokenize_pieces(rows, tokenizer_path, max_tokens, carry=["origin"])
    )
    metadata = materialize(pieces.drop("ids")).withColumn("row", F.col("origin.row"))

    stream = number_rows(
        metadata.filter(F.col("piece") == 0).select("origin", "row", "doc_id"),
        ["origin"],
    )
    epochs = number_rows(
        stream.select("row", "doc_id", F.col("position").alias("place")),
        ["place"],
        by=["doc_id"],
    )
    positions = epochs.select("row", "position", "place").toDF(
        "row", "epoch", "position"
    )
    numbered = materialize(metadata.drop("origin").join(positions, "row"))
    packed = pack_pieces(numbered.drop("row"), max_tokens, "position", num_buckets)
    with_row_id = packed.join(
        numbered.select("position", "piece", "row"), ["position", "piece"]
    )
    return with_row_id.join(
        pieces.select("origin.row", "piece", "ids"), ["row", "piece"]
    ).select(*packed.columns, "ids")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Aggregate packed pieces into one row per sequence with concatenated ``ids``, ``doc_ids`` and ``offsets``.

    The offsets mark the piece boundaries, where attention masks and position ids reset.
    """
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "ids"))
    ).alias("pieces")
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces)
        .select(
            "sequence_id",
            F.flatten("pieces.ids").alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
        )
    )


def _sequence_id_from_rank(
    lengths: DataFrame, max_tokens: int, num_buckets: int
) -> Column:
    """Return a column that maps a piece's ``position``, its rank by bucket and length, to its sequence id.

    Each bucket (the ``stretch`` column) is planned in a separate task. The size of the broadcast lookup table is
    bounded by the number of patterns.
    """

    def plan_bucket(counts: pa.Table) -> pa.Table:
        histogram, slots, first_id = np.zeros(max_tokens + 1, np.int64), [], 0
        histogram[counts["length"].to_numpy()], bucket = (
            counts["count"].to_numpy(),
            counts["stretch"][0].as_py(),
        )
        for pattern in choose_patterns(histogram):
            slots += [
                (bucket, length, first_id, count, pattern.repeats)
                for length, count in pattern.contents
            ]
            first_id += pattern.repeats
        return pa.table(list(np.array(slots, np.int64).T), _SLOT_COLUMNS)

    ship_package(lengths.sparkSession)
    histograms = lengths.groupBy(
        F.col("stretch").cast("int").alias("stretch"), "length"
    ).count()
    by_bucket = histograms.repartitionById(num_buckets, F.col("stretch")).groupBy(
        "stretch"
    )
    slot_table = by_bucket.applyInArrow(
        plan_bucket, ", ".join(f"{name} long" for name in _SLOT_COLUMNS)
    ).toArrow()
    sorted_slots = slot_table.sort_by([(name, "ascending") for name in _SLOT_COLUMNS])
    bucket, _, first_id, piece_counts, repeats = (
        column.to_numpy() for column in sorted_slots.columns
    )
    sequence_counts = np.zeros(num_buckets, np.int64)
    sizes = piece_counts * repeats
    np.maximum.at(sequence_counts, bucket, first_id + repeats)
    lookup = (
        sizes.cumsum() - sizes,
        first_id + (sequence_counts.cumsum() - sequence_counts)[bucket],
        piece_counts.astype(np.int32),
    )
    broadcast_lookup = lengths.sparkSession.sparkContext.broadcast(lookup)

    @F.arrow_udf("long")
    def lookup_sequence_id(positions: pa.Array) -> pa.Array:
        first_position, first_sequence, pieces_per_sequence = broadcast_lookup.value
        position = positions.to_numpy()
        slot = np.searchsorted(first_position, position, side="right") - 1
        return pa.array(
            first_sequence[slot]
            + (position - first_position[slot]) // pieces_per_sequence[slot]
        )

    return lookup_sequence_id("position")


def _renumber_sequences(assignments: DataFrame) -> DataFrame:
    assignments = materialize(assignments)
    first_pieces = number_rows(
        assignments.filter(F.col("offset") == 0).select("turn", "sequence_id"),
        ["turn", "sequence_id"],
    )
    return assignments.join(first_pieces, "sequence_id").select(
        "copy", F.col("position").alias("sequence_id"), "offset"
    )
