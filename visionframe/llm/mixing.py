"""Mix sources according to target weights that vary over training, using only native Spark expressions.

A source's *schedule* gives its weight at evenly spaced times from 0 (the start of training) to 1, with linear
interpolation in between. The schedule's integral is the source's overall weight and determines its target word count.
The cumulative integral, scaled to that target, is the source's cumulative word demand. Documents are queued in a new
random order each epoch, and a document's ``position`` is the time at which demand reaches its middle word. The queue is
truncated once the target word count is reached.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from visionframe.defaults import SEED
from visionframe.functions.draws import uniform
from visionframe.llm.text import DOCUMENT_KEY, document_key, text_or_empty, word_count
from visionframe.operators.keys import salted_join
from visionframe.operators.ordering import preceding_rows_window
from visionframe.runtime import materialize, get_target_partitions

_SLICES_PER_TASK = 8
_WORD_END_PATTERN = r"(?<=[^\x20\x09-\x0D])(?=[\x20\x09-\x0D])"


@dataclass(frozen=True)
class Curriculum:
    """The documents sampled for a data mix and their positions in training.

    ``documents`` has one row per document: ``doc_id``, ``source``, ``size``, and its source's ``source_size`` and
    ``target``. ``uses`` has one row for each time a document is sampled: ``doc_id``, ``source``, ``size``, the number
    of ``words`` used, ``epoch`` and ``position``.
    """

    documents: DataFrame
    uses: DataFrame

    def summary(self) -> DataFrame:
        """Return ``documents`` with the total words ``taken`` across all epochs and the ascending ``positions``."""
        positions = F.sort_array(F.collect_list("position")).alias("positions")
        usage = self.uses.groupBy(DOCUMENT_KEY).agg(
            F.sum("words").alias("taken"), positions
        )
        return self.documents.join(usage, DOCUMENT_KEY, "left").select(
            "doc_id",
            "size",
            "source_size",
            "target",
            F.coalesce("taken", F.lit(0)).alias("taken"),
            "source",
            F.coalesce("positions", F.array()).alias("positions"),
        )

    def arrange(self, docs: DataFrame) -> DataFrame:
        """Build the training stream: one row of ``docs`` per use, range-partitioned and sorted by position.

        Adds ``epoch`` and ``position``, overwriting any existing columns with those names. A partially used ``text``
        is truncated after the last word used.
        """
        keyed = docs.drop(DOCUMENT_KEY, "epoch", "position").select("*", document_key())
        row_num = F.row_number().over(
            Window.partitionBy(DOCUMENT_KEY).orderBy(F.asc_nulls_last("source"))
        )
        deduped = (
            keyed.withColumn("epoch", row_num).filter(F.col("epoch") == 1).drop("epoch")
        )
        word_limit = F.when(
            F.col("words") < F.col("size"), F.col("words").cast("int")
        ).alias("cut")
        uses = self.uses.select(
            DOCUMENT_KEY, F.struct("epoch", "position", word_limit).alias("epoch")
        )
        use = F.col("epoch")
        truncated = F.array_join(
            F.slice(F.split("text", _WORD_END_PATTERN), 1, use["cut"]), ""
        )
        text = F.when(use["cut"].isNull(), F.col("text")).otherwise(truncated)
        output_cols = {"text": text, "epoch": use["epoch"], "position": use["position"]}
        return (
            deduped.join(uses, DOCUMENT_KEY)
            .withColumns(output_cols)
            .orderBy("position", DOCUMENT_KEY)
            .drop(DOCUMENT_KEY)
        )


def plan_curriculum(
    docs: DataFrame,
    schedules: DataFrame,
    budget_share: float = 1.0,
    max_epochs: int = 3,
    seed: int = SEED,
) -> Curriculum:
    """Plan a mix of ``docs`` (``doc_id``, ``text``, ``source``) sized at ``budget_share`` of their total word count.

    ``schedules`` has one row per source: ``source`` and ``schedule``, an array of weights. Each source is capped at
    ``max_epochs`` times its size, and any shortfall is redistributed to the other sources by weight. Every source meets
    its target to the nearest word. Documents are used in full, except that a source's last one may be truncated, so a
    very long text cannot cause the target to be overshot or missed.

    A null source is treated as a regular source. Sources without a schedule are not sampled, and null or negative
    weights count as 0. Null and empty texts have size 0 and are never sampled. Rows are deduplicated on ``doc_id``
    (nullable) and ``text``, keeping the first source in sort order. Other columns are ignored. Empty input yields
    empty output.
    """
    word_counts = docs.select(
        document_key(), "source", word_count(text_or_empty()).alias("size")
    )
    deduped = word_counts.groupBy(DOCUMENT_KEY, "size").agg(
        F.struct(F.min("source").alias("source")).alias("_source")
    )
    doc_sizes = materialize(deduped)
    sources = materialize(
        _compute_targets(doc_sizes, schedules, budget_share, max_epochs)
    )
    documents = materialize(
        salted_join(doc_sizes, sources, ["_source"], "inner", [DOCUMENT_KEY])
    )

    quota = F.floor(F.col("target") + 0.5)
    offset = F.col("words_before")
    sampled = (
        _build_source_queues(documents, seed)
        .filter(offset < quota)
        .withColumn("words", F.least("size", quota - offset))
    )
    position = _inverse_cdf(
        F.col("schedule"), F.col("integrals"), (offset + F.col("words") / 2) / quota
    )
    doc_cols = [DOCUMENT_KEY, f"{DOCUMENT_KEY}.doc_id", "_source.source", "size"]
    uses = sampled.select(*doc_cols, "words", "epoch", position.alias("position"))
    return Curriculum(documents.select(*doc_cols, "source_size", "target"), uses)


def _compute_targets(
    doc_sizes: DataFrame, schedules: DataFrame, budget_share: float, max_epochs: int
) -> DataFrame:
    """Return one row per source with its ``source_size``, ``schedule``, cumulative ``integrals`` and ``target``.

    Uses water-filling: each target is min(cap, level x weight), with the level chosen so that targets sum to the
    budget. Sources are sorted in the order they reach their caps. For each source, assuming that all preceding ones are
    capped gives a lower bound on the level, and the largest of these bounds is the level itself.
    """
    weights = F.transform(
        "schedule", lambda weight: F.greatest(weight.cast("double"), F.lit(0.0))
    )
    source_schedules = schedules.groupBy(F.struct("source").alias("_source")).agg(
        F.max(weights).alias("schedule")
    )
    constant_schedule = F.array_repeat(F.coalesce(F.get("schedule", 0), F.lit(0.0)), 2)
    sources = (
        doc_sizes.groupBy("_source")
        .agg(F.sum("size").alias("source_size"))
        .join(source_schedules, "_source", "left")
        .withColumn(
            "schedule",
            F.when(F.size("schedule") > 1, F.col("schedule")).otherwise(
                constant_schedule
            ),
        )
        .withColumn("integrals", _cumulative_integrals(F.col("schedule")))
    )
    weight = F.element_at("integrals", -1)
    cap = F.col("source_size") * float(max_epochs)
    cap_order = [F.try_divide(cap, weight).asc_nulls_last(), "_source"]
    global_window = Window.partitionBy()
    capped_words = F.coalesce(
        F.sum(cap).over(preceding_rows_window([], cap_order)), F.lit(0.0)
    )
    uncapped_weight = F.sum(weight).over(
        Window.orderBy(*cap_order).rowsBetween(Window.unboundedPreceding, 0)
    )
    uncapped_weight = F.sum(weight).over(global_window) - uncapped_weight + weight
    bound = F.when(
        weight > 0,
        (F.sum("source_size").over(global_window) * budget_share - capped_words)
        / uncapped_weight,
    )
    level = F.coalesce(F.max("bound").over(global_window), F.lit(0.0))
    return (
        sources.withColumn("bound", bound)
        .withColumn("target", F.least(cap, level * weight))
        .drop("bound")
    )


def _cumulative_integrals(schedule: Column) -> Column:
    """Integrate the schedule from time 0 to each of its points using the trapezoidal rule."""
    num_segments = F.size(schedule) - 1

    def add_trapezoid(acc: Column, i: Column) -> Column:
        return F.array_append(
            acc,
            F.element_at(acc, -1) + (schedule[i - 1] + schedule[i]) / 2 / num_segments,
        )

    return F.aggregate(
        F.sequence(F.lit(1), num_segments), F.array(F.lit(0.0)), add_trapezoid
    )


def _inverse_cdf(schedule: Column, integrals: Column, quantile: Column) -> Column:
    """Return the time at which the normalized cumulative integral reaches ``quantile``, strictly between 0 and 1."""
    num_segments = F.size(schedule) - 1
    demand = quantile * F.element_at(integrals, -1)
    idx = F.size(F.filter(integrals, lambda integral: integral < demand)) - 1
    residual = (demand - integrals[idx]) * num_segments
    start = schedule[idx]
    slope = schedule[idx + 1] - schedule[idx]
    # Solve start * x + slope * x^2 / 2 = residual, using the form of the quadratic formula that allows a zero slope.
    segment_offset = (
        2
        * residual
        / (start + F.sqrt(F.greatest(start * start + 2 * slope * residual, F.lit(0.0))))
    )
    return (idx + segment_offset) / num_segments


def _build_source_queues(documents: DataFrame, seed: int) -> DataFrame:
    """Return one row per document and full or partial epoch, with its offset in the source's queue as ``words_before``.

    The queue is bucketed into slices by the random sort key, so no single task computes a whole source's prefix sum.
    """
    num_slices = _SLICES_PER_TASK * get_target_partitions(documents.sparkSession)
    last_epoch = F.ceil(F.col("target") / F.col("source_size")).cast("int") - 1
    queue = (
        documents.filter((F.col("size") > 0) & (F.col("target") > 0))
        .withColumn("epoch", F.explode(F.sequence(F.lit(0), last_epoch)))
        .withColumn(
            "draw",
            uniform("curriculum", F.col(DOCUMENT_KEY), F.col("epoch"), seed=seed),
        )
        .withColumn(
            "slice",
            F.struct(
                "_source", "epoch", F.floor(F.col("draw") * num_slices).alias("number")
            ),
        )
    )
    preceding_words = F.sum("words").over(
        preceding_rows_window(["slice._source"], ["slice"])
    )
    slice_offsets = queue.groupBy("slice").agg(F.sum("size").alias("words"))
    slice_offsets = slice_offsets.select(
        "slice", F.coalesce(preceding_words, F.lit(0)).alias("slice_start")
    )
    local_offset = F.coalesce(
        F.sum("size").over(preceding_rows_window(["slice"], ["draw", DOCUMENT_KEY])),
        F.lit(0),
    )
    return queue.join(slice_offsets, "slice").withColumn(
        "words_before", F.col("slice_start") + local_offset
    )
