"""Summary tables maintained incrementally from streaming training and scoring logs.

There are no watermarks, so late rows are never dropped and each table converges to the batch result regardless of
arrival order. Intermediate state lives in Spark's state store, so the cost of a micro-batch depends only on its own
rows. Writes are idempotent, so replaying a micro-batch is safe.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import partial

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import ArrayType

from visionframe.defaults import CLASSES, MAIN_MODEL, SECOND_MODEL
from visionframe.functions.scores import softmax
from visionframe.functions.vectors import (
    elements,
    floor_div,
    is_finite,
    is_finite_vector,
)
from visionframe.operators import ensemble, history, metrics
from visionframe.operators.evaluation import PASS_KEY, evaluate
from visionframe.runtime import (
    SHUFFLE_PARTITIONS_KEY,
    cached,
    session_setting,
    ship_package,
    create_small_dataframe,
    get_target_partitions,
)
from visionframe.sources.filesystem import Location
from visionframe.sources.keyed_table import KeyedTable
from visionframe.sources.tables import SCHEMAS
from visionframe.streaming.runner import (
    FILES_PER_BATCH,
    ChainedStreams,
    create_file_stream_reader,
    start,
)

_SUMMARY_STATE_SCHEMA = (
    "blocks array<string>, batches array<bigint>, summaries array<string>"
)


class LiveTable(ABC):
    """A summary of the standard table ``source``, upserted by ``keys`` into ``<output>/table``."""

    source: str
    keys: Sequence[str]

    def __init__(self, spark: SparkSession, output: str) -> None:
        self.spark = spark
        self.output = output
        self._no_state = self.aggregate(
            create_small_dataframe(spark, [], SCHEMAS[self.source])
        )
        columns = self.to_result(self._no_state).dtypes
        self.table = KeyedTable(
            spark,
            f"{output}/table",
            ", ".join(f"`{c}` {dtype}" for c, dtype in columns),
            self.keys,
        )

    def read(self) -> DataFrame:
        """Return the summary as of the last completed micro-batch."""
        return self.table.read()

    def follow(
        self,
        stream_df: DataFrame,
        interval: str | None = None,
        state_partitions: int | None = None,
    ) -> StreamingQuery | ChainedStreams:
        """Start updating the table from a stream of source rows.

        Spark fixes the number of ``state_partitions`` on the first run, so choose it for the table's eventual size.
        It defaults to the session's shuffle partition count.
        """

        def upsert_batch(updates_df: DataFrame, batch_id: int) -> None:
            self.table.upsert(self.to_result(updates_df))

        return _start_update_query(
            self.aggregate(stream_df),
            upsert_batch,
            self.output,
            interval,
            state_partitions,
        )

    @abstractmethod
    def aggregate(self, df: DataFrame) -> DataFrame:
        """Build the streaming aggregation kept in the state store."""

    def to_result(self, state: DataFrame) -> DataFrame:
        """Convert the complete aggregation state for a set of keys into output rows."""
        return state


class PassMetrics(LiveTable):
    """Loss, accuracy, macro F1 and the confusion matrix for each pass. Scores are treated as append-only."""

    source, keys = "epoch_scores", PASS_KEY

    def __init__(
        self, spark: SparkSession, output: str, classes: Sequence[str] = CLASSES
    ) -> None:
        self.classes = classes
        super().__init__(spark, output)

    def aggregate(self, df: DataFrame) -> DataFrame:
        macro_f1 = {"f1_macro": metrics.average_f1(self.classes)["f1_macro"]}
        selected_metrics = [
            metrics.accuracy(),
            macro_f1,
            metrics.confusion(self.classes),
        ]
        return evaluate(df, PASS_KEY, metrics=selected_metrics, classes=self.classes)


class RevisableTable(LiveTable):
    """A summary of a log that is deduplicated by ``owner`` and ``counter``, keeping the row with the latest ``time``.

    A correction can lower a maximum or retract a row, so running totals are not enough and two chained queries are
    used. The first keeps the latest row for each counter value, bucketed into blocks of ``block_size`` values. A block
    has a fixed size however often it is corrected, and a long run's blocks are distributed across all tasks. This query
    appends a summary of each changed block to ``<output>/blocks``. The second keeps the block summaries for each table
    key and upserts the final rows for the affected keys. Neither query reads the output table.
    """

    owner: Sequence[str]
    counter: str
    time: str
    block_size = 32

    def relevant(self, df: DataFrame) -> DataFrame:
        """Select the rows and columns to keep in state."""
        return df

    @abstractmethod
    def summarise_blocks(
        self, latest_df: DataFrame, group_cols: Sequence[str]
    ) -> DataFrame:
        """Return one summary per block and key. Placeholder rows, null except for their key, must not contribute."""

    @abstractmethod
    def finish(self, summaries_df: DataFrame) -> DataFrame:
        """Merge the block summaries into one output row per key, omitting keys with no contributing rows left."""

    def aggregate(self, df: DataFrame) -> DataFrame:
        df, slot = self.relevant(df), F.pmod(self.counter, F.lit(self.block_size))
        fields = [
            self.time,
            *(name for name in df.columns if name not in (*self.owner, self.time)),
        ]
        # Keep a placeholder for every key a block has held, so the key is still updated when its last row changes key.
        placeholder = F.struct(
            *(
                F.when(F.lit(name in self.keys), F.col(name)).alias(name)
                for name in fields
            )
        )
        block = floor_div(F.col(self.counter) - slot, self.block_size)
        bucketed_df = df.withColumns(
            {
                "block": block,
                "slot": slot,
                "entry": F.struct(*fields),
                "blank": placeholder,
            }
        )
        latest_per_slot = (
            F.max(F.when(F.col("slot") == index, F.col("entry")))
            for index in range(self.block_size)
        )
        entries = F.concat(F.array(*latest_per_slot), F.collect_set("blank"))
        return bucketed_df.groupBy(*self.owner, "block").agg(entries.alias("entries"))

    def to_result(self, state: DataFrame) -> DataFrame:
        return self.finish(self._summaries(state))

    def follow(
        self,
        stream_df: DataFrame,
        interval: str | None = None,
        state_partitions: int | None = None,
    ) -> ChainedStreams:
        blocks_dir = f"{self.output}/blocks"
        summary_schema = self._summaries(self._no_state).schema
        key_ddl = (
            self._summaries(self._no_state)
            .select(*self.keys)
            .schema.toNullable()
            .toDDL()
        )

        def append_block_summaries(updates_df: DataFrame, batch_id: int) -> None:
            block = F.to_json(F.struct(*self.owner, "block"))
            summary = F.to_json(F.struct("*"))
            blocks_df = self._summaries(updates_df).select(
                *self.keys, block.alias("block"), summary.alias("summary")
            )
            blocks_df.withColumn("batch", F.lit(batch_id).cast("long")).write.mode(
                "append"
            ).parquet(blocks_dir)

        def upsert_batch(updates_df: DataFrame, batch_id: int) -> None:
            with cached(updates_df):
                summaries_df = updates_df.select(
                    F.inline(F.from_json("summaries", ArrayType(summary_schema)))
                )
                self.table.upsert(self.finish(summaries_df), updates_df)

        def start_downstream() -> StreamingQuery:
            reader = create_file_stream_reader(self.spark, FILES_PER_BATCH)
            blocks_df = reader.schema(
                f"{key_ddl}, block string, summary string, batch bigint"
            ).parquet(blocks_dir)
            update_state = partial(_update_summary_state, [*self.keys, "summaries"])
            updates_df = blocks_df.groupBy(*self.keys).applyInPandasWithState(
                update_state,
                f"{key_ddl}, summaries string",
                _SUMMARY_STATE_SCHEMA,
                "update",
                GroupStateTimeout.NoTimeout,
            )
            return _start_update_query(
                updates_df,
                upsert_batch,
                f"{self.output}/totals",
                interval,
                state_partitions,
            )

        ship_package(self.spark)
        Location(self.spark, blocks_dir).make_folder()
        upstream = _start_update_query(
            self.aggregate(stream_df),
            append_block_summaries,
            self.output,
            interval,
            state_partitions,
        )
        return ChainedStreams(upstream, start_downstream, runs_on=interval is not None)

    def _summaries(self, state: DataFrame) -> DataFrame:
        latest_df = state.select(
            *self.owner, "block", F.inline(F.array_compact("entries"))
        )
        return self.summarise_blocks(
            latest_df, list(dict.fromkeys([*self.keys, *self.owner, "block"]))
        )


class EpochLosses(RevisableTable):
    """The weighted training loss and latest learning rate for each epoch."""

    source, owner, counter, time = "train_steps", ("run",), "step", "logged_at"
    keys = "run", "epoch"

    def summarise_blocks(
        self, latest_df: DataFrame, group_cols: Sequence[str]
    ) -> DataFrame:
        return history.summarize_epochs(latest_df, group_cols).drop(
            "n_batches", "n_skipped"
        )

    def finish(self, summaries_df: DataFrame) -> DataFrame:
        return (
            summaries_df.dropna(subset="last_step")
            .groupBy(*self.keys)
            .agg(
                F.sum("n_rows").alias("n_rows"),
                F.try_divide(
                    F.sum(F.col("n_rows") * F.col("loss")), F.sum("n_rows")
                ).alias("loss"),
                F.max("last_step").alias("last_step"),
                F.max_by("last_lr", "last_step").alias("last_lr"),
            )
        )


class BestEpochs(RevisableTable):
    """Each run's best epoch by validation AUC. Ties go to the earliest epoch."""

    source, owner, counter, time = "run_history", ("run",), "epoch", "logged_at"
    keys = owner

    def relevant(self, df: DataFrame) -> DataFrame:
        return df.where(history.is_validation_metric(history.SELECTION_METRIC)).drop(
            "split", "metric"
        )

    def summarise_blocks(
        self, latest_df: DataFrame, group_cols: Sequence[str]
    ) -> DataFrame:
        is_valid = is_finite(F.col("value"))
        row_summary = {
            "n_epochs": F.lit(1),
            "best_epoch": F.col("epoch"),
            "best_auc": F.col("value"),
        }
        masked_cols = {
            name: F.when(is_valid, value) for name, value in row_summary.items()
        }
        return self._best(latest_df.withColumns(masked_cols), group_cols)

    def finish(self, summaries_df: DataFrame) -> DataFrame:
        return self._best(summaries_df.dropna(subset="best_auc"), self.keys)

    @staticmethod
    def _best(candidates_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
        auc = F.col("best_auc")
        return candidates_df.groupBy(*group_cols).agg(
            F.sum("n_epochs").cast("int").alias("n_epochs"),
            F.min_by(
                "best_epoch", F.when(auc.isNotNull(), F.struct(-auc, "best_epoch"))
            ).alias("best_epoch"),
            F.max(auc).alias("best_auc"),
        )


class Blends(RevisableTable):
    """Blended class probabilities for each image. By default, ``MAIN_MODEL`` and ``SECOND_MODEL`` have equal weight."""

    source, owner, counter, time = (
        "view_scores",
        ("image_id", "model"),
        "view_no",
        "scored_at",
    )
    keys = ("image_id",)
    block_size = 8

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        weights: Mapping[str, float] | None = None,
        classes: Sequence[str] = CLASSES,
    ) -> None:
        self.weights = weights or {MAIN_MODEL: 1.0, SECOND_MODEL: 1.0}
        self.classes = classes
        super().__init__(spark, output)

    def relevant(self, df: DataFrame) -> DataFrame:
        return df.where(F.col("model").isin(*self.weights))

    def summarise_blocks(
        self, latest_df: DataFrame, group_cols: Sequence[str]
    ) -> DataFrame:
        logits = F.col("logits")
        n_classes = len(self.classes)
        row_summary = {"n_views": F.lit(1), "probabilities": softmax(logits, n_classes)}
        masked_cols = {
            name: F.when(is_finite_vector(logits, n_classes), value)
            for name, value in row_summary.items()
        }
        return self._averaged(latest_df.withColumns(masked_cols), group_cols)

    def finish(self, summaries_df: DataFrame) -> DataFrame:
        averaged_df = self._averaged(summaries_df.dropna(subset="n_views"), self.owner)
        blended_df = ensemble.blend_models(
            averaged_df, {"live": self.weights}, classes=self.classes
        )
        return ensemble.with_class_columns(blended_df.drop("blend"), self.classes)

    def _averaged(self, partials_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
        n_views = F.col("n_views")
        means = (
            F.sum(n_views * prob) / F.sum(n_views)
            for prob in elements(F.col("probabilities"), len(self.classes))
        )
        return partials_df.groupBy(*group_cols).agg(
            F.sum(n_views).cast("int").alias("n_views"),
            F.array(*means).alias("probabilities"),
        )


def _start_update_query(
    updates_df: DataFrame,
    write_batch: Callable[[DataFrame, int], None],
    output: str,
    interval: str | None,
    state_partitions: int | None,
) -> StreamingQuery:
    with session_setting(
        updates_df.sparkSession,
        SHUFFLE_PARTITIONS_KEY,
        state_partitions or get_target_partitions(updates_df.sparkSession),
    ):
        return start(
            updates_df.writeStream.outputMode("update").foreachBatch(write_batch),
            output,
            interval,
        )


def _update_summary_state(
    columns: Sequence[str],
    key: tuple,
    passed: Iterator[pd.DataFrame],
    state: GroupState,
) -> Iterator[pd.DataFrame]:
    """Keep the latest micro-batch's summary for each block of a key, and emit all summaries as one JSON array."""
    latest_by_block = {
        block: (batch_id, summary)
        for block, batch_id, summary in zip(*state.getOption or (), strict=True)
    }
    for pdf in passed:
        for block, *candidate in zip(
            pdf["block"], pdf["batch"].tolist(), pdf["summary"], strict=True
        ):
            latest_by_block[block] = max(
                latest_by_block.get(block, ()), tuple(candidate)
            )
    batch_ids, summaries = map(list, zip(*latest_by_block.values(), strict=True))
    state.update((list(latest_by_block), batch_ids, summaries))
    yield pd.DataFrame([(*key, f"[{','.join(summaries)}]")], columns=columns)
