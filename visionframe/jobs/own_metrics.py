"""Job that evaluates user-defined metrics on a table of scores and writes a report."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from visionframe.defaults import CLASSES
from visionframe.operators.evaluation import PASS_KEY
from visionframe.operators.own_metrics import (
    MAX_COLLECTED_ROWS,
    MergeableMetric,
    PlainMetric,
    evaluate_user_metrics,
)
from visionframe.sources.tables import write_and_read
from visionframe.sources.versions import VersionedFolder


def report_custom_metrics(
    scores_df: DataFrame,
    metrics: Mapping[str, PlainMetric | MergeableMetric],
    output: str,
    by: Sequence[str] = PASS_KEY,
    classes: Sequence[str] = CLASSES,
    max_collected_rows: int = MAX_COLLECTED_ROWS,
) -> DataFrame:
    """Overwrite and return the ``values`` table in ``output``. Failed metrics and their reasons go to ``failures``."""
    with VersionedFolder(scores_df.sparkSession, output).publish() as path:
        values_df = write_and_read(
            evaluate_user_metrics(scores_df, metrics, by, classes, max_collected_rows),
            f"{path}/values",
        )
        values_df.filter("failed").select(*by, "metric", "reason").write.parquet(
            f"{path}/failures"
        )
    return values_df
