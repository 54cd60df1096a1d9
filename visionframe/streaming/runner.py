"""Helpers for reading streams and starting queries. Each job stores its Spark checkpoint in ``<output>/stream``."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery

from visionframe.sources.tables import SCHEMAS

FILES_PER_BATCH = 1_000


def create_file_stream_reader(
    spark: SparkSession, files_per_batch: int
) -> DataStreamReader:
    """Create a reader that accepts files of any age. By default, Spark skips files a week older than the newest."""
    return spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge="36500d"
    )


def read_table_stream(
    spark: SparkSession, folder: str, name: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Stream the Parquet files that land in ``folder``, using the schema of the standard table ``name``."""
    return (
        create_file_stream_reader(spark, files_per_batch)
        .schema(SCHEMAS[name])
        .parquet(folder)
    )


def start(
    writer: DataStreamWriter, output: str, interval: str | None
) -> StreamingQuery:
    """Start a query that triggers every ``interval``, such as ``"1 minute"``.

    Without an interval, the query processes all available input and stops. In both modes, restarting with the same
    ``output`` resumes from the checkpoint.
    """
    triggered_writer = (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )
    return triggered_writer.option("checkpointLocation", f"{output}/stream").start()


class ChainedStreams:
    """Two streaming queries, where ``second`` reads the output of ``first``.

    Long-running queries (``runs_on=True``) start together. For ``availableNow`` queries, ``awaitTermination`` starts
    the second after the first finishes.
    """

    def __init__(
        self,
        first: StreamingQuery,
        start_second: Callable[[], StreamingQuery],
        runs_on: bool,
    ) -> None:
        self.first = first
        self.second = start_second() if runs_on else None
        self._start_second = start_second

    def awaitTermination(self) -> None:
        """Block until the chain terminates. If either concurrently running query ends or fails, stop the other."""
        if self.second is None:
            self.first.awaitTermination()
            self.second = self._start_second()
            self.second.awaitTermination()
        try:
            while not (
                self.first.awaitTermination(1) or self.second.awaitTermination(1)
            ):
                continue
        finally:
            self.stop()

    def stop(self) -> None:
        for query in filter(None, (self.first, self.second)):
            query.stop()
