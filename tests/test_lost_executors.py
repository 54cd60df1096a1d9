"""Check that results are unchanged when an executor's shuffle files and cached blocks are lost mid-query."""

from functools import partial

import pytest

from tests.support.compare import assert_same_rows
from visionframe.plans import evaluation, histories, images, manifests


def simulate_executor_loss(spark):
    spark_env = spark._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in spark._jsc.getPersistentRDDs():
        spark_env.blockManager().master().removeRdd(rdd_id, True)


@pytest.mark.parametrize(
    "query",
    [
        evaluation.roc_auc_per_class,
        manifests.stratified_split,
        histories.run_leaderboard,
        images.augment_train,
    ],
    ids=lambda query: query.__name__,
)
def test_partitions_are_consistent_after_executor_loss(spark, sample, scattered, query):
    expected = query(spark, sample).toArrow()
    result_df, rows = query(spark, sample), []
    for row in result_df.toLocalIterator():
        rows.append(row)
        if len(rows) == len(expected) // 2:
            simulate_executor_loss(spark)
    assert_same_rows(spark.createDataFrame(rows, result_df.schema), expected)
