"""Check that AUC ranking scales to more rows by adding tasks rather than increasing the task size."""

import re

import numpy as np
import pytest

from tests.support import naive
from tests.support.compare import executed_plan
from visionframe.operators import auc, ordering


@pytest.mark.parametrize("large_from", [0, 10_000], ids=["sliced", "whole"])
@pytest.mark.parametrize("waves", [2, 3])
def test_task_count_scales_with_row_count(spark, monkeypatch, large_from, waves):
    monkeypatch.setattr(ordering, "LARGE_GROUP_ROWS", (large_from, large_from))
    monkeypatch.setattr(auc, "ROWS_PER_TASK", 10)
    num_tasks = waves * spark.sparkContext.defaultParallelism
    columns = (
        "id % 2 run",
        "int(id % 3) label",
        "1 copies",
        "array(double(id % 7), 0d) scores",
    )
    auc_df = auc.compute_class_aucs(
        spark.range(10 * num_tasks).selectExpr(*columns), ["run"]
    )
    ids = np.arange(10 * num_tasks)
    assert re.search(
        rf"hashpartitioning\(.*, {num_tasks}\), REPARTITION_BY_NUM",
        executed_plan(auc_df),
    )
    rows = auc_df.collect()
    assert len(rows) == 4
    for row in rows:
        run_row_ids = ids[ids % 2 == row.run]
        assert row.auc == pytest.approx(
            (
                0.5
                if row.class_index
                else naive.auc(run_row_ids % 7, run_row_ids % 3 == 0)
            ),
            abs=1e-12,
        )
