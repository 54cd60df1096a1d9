"""Test custom NumPy metrics against row-by-row, single-process reference implementations."""

import statistics
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark import TaskContext

from tests.support import naive
from tests.support.compare import count_shuffled_rows
from visionframe.operators.own_metrics import MergeableMetric, evaluate_user_metrics
from visionframe.plans.evaluation import evaluate_custom_metrics


def reference_metrics(rows):
    n = len(rows)
    predictions = [z.index(max(z)) for _, z in rows]
    label_counts = Counter(y for y, _ in rows)
    prediction_counts = Counter(predictions)
    correct_counts = Counter(
        y
        for (y, _), prediction in zip(rows, predictions, strict=True)
        if y == prediction
    )
    chance_agreement = (
        sum(label_counts[k] * prediction_counts[k] for k in range(4)) / n**2
    )
    return {
        "median_margin": statistics.median(
            z[y] - max(z[:y] + z[y + 1 :]) for y, z in rows
        ),
        "worst_recall": (
            min(correct_counts[k] / label_counts[k] for k in range(4))
            if len(label_counts) == 4
            else None
        ),
        "brier": sum(
            ((naive.softmax(np.array(z)) - np.eye(4)[y]) ** 2).sum() for y, z in rows
        )
        / n,
        "kappa": (
            (correct_counts.total() / n - chance_agreement) / (1 - chance_agreement)
            if chance_agreement < 1
            else None
        ),
    }


@pytest.mark.parametrize("folder", ["awkward", "sample"])
def test_example_metrics_match_reference_and_record_failures(
    spark, request, tmp_path, folder
):
    tables_dir = request.getfixturevalue(folder)
    rows_by_pass = defaultdict(list)
    if folder == "awkward":
        request.getfixturevalue("scattered")
    for row in naive.table(tables_dir, "epoch_scores"):
        if row["label"] in range(4) and naive.is_finite_vector(row["logits"], 4):
            rows_by_pass[row["run"], row["split"], row["epoch"]].append(
                (row["label"], row["logits"])
            )
    expected = {
        (*key, name): value
        for key, rows in rows_by_pass.items()
        for name, value in reference_metrics(rows).items()
    }

    rows = evaluate_custom_metrics(spark, tables_dir, str(tmp_path)).collect()
    assert len(rows) == len(expected) and {
        row[:4]: row.value for row in rows
    } == pytest.approx(expected, abs=1e-10)
    assert all(
        (row.n, row.failed) == (len(rows_by_pass[row[:3]]), row.value is None)
        for row in rows
    )
    failures = {
        row[:4]
        for row in spark.read.parquet(f"{tmp_path}/000001-full/failures").collect()
        if row.reason
    }
    assert (
        failures == {key for key, value in expected.items() if value is None} != set()
    )


def test_skewed_group_is_merged_from_partial_aggregates_and_never_gathered(spark):
    columns = (
        "IF(id % 3 = 0, NULL, id % 10) run",
        "int(id % 4) label",
        "array(id, 0d, 0d, 0d) logits",
        "2 copies",
    )
    scores_df = spark.range(6_000, numPartitions=6).selectExpr(*columns)
    task_count = MergeableMetric(
        lambda labels, logits: {TaskContext.get().partitionId()}, len, set.union
    )
    logit_sum = MergeableMetric(lambda labels, logits: logits.sum(), float)
    merged_df = evaluate_user_metrics(
        scores_df, {"tasks": task_count, "total": logit_sum}, ["run"]
    )
    assert count_shuffled_rows(merged_df, "scores") == 0
    skewed_results = sorted(row[1:4] for row in merged_df.collect() if row.run is None)
    assert skewed_results == [
        ("tasks", 4_000, 6),
        ("total", 4_000, 2 * sum(range(0, 6_000, 3))),
    ]

    non_mergeable_results = evaluate_user_metrics(
        scores_df,
        {"rows": lambda labels, _: len(labels)},
        ["run"],
        max_gathered_rows=800,
    ).collect()
    assert {row.run: row.value for row in non_mergeable_results} == {
        None: None,
        **dict.fromkeys(range(10), 800),
    }
    assert [
        "MergeableMetric" in row.reason for row in non_mergeable_results if row.failed
    ] == [True]


def test_metric_failures_are_isolated(spark):
    def mutate_and_raise(labels, logits):
        logits[:] = 0
        raise KeyError("on purpose")

    metrics = {
        "vandal": mutate_and_raise,
        "sum": lambda labels, logits: logits.sum(),
        "nan": lambda labels, logits: np.nan,
        "no number": lambda labels, logits: logits,
        "partial": MergeableMetric(mutate_and_raise, float),
        "state": MergeableMetric(
            lambda labels, logits: (label for label in labels), float
        ),
        "merge": MergeableMetric(lambda labels, logits: None, float),
        "merged sum": MergeableMetric(lambda labels, logits: logits.sum(), float),
    }
    scores_df = spark.range(10, numPartitions=2).selectExpr(
        "0 label", "array(1d, 0d, 0d, 0d) logits"
    )
    outcomes = {
        row.metric: row.value or row.reason.split(":")[0]
        for row in evaluate_user_metrics(scores_df, metrics).collect()
    }
    assert outcomes == {
        **dict.fromkeys(["sum", "merged sum"], 10),
        **dict.fromkeys(["vandal", "partial"], "KeyError"),
        **dict.fromkeys(["no number", "state", "merge"], "TypeError"),
        "nan": "The result is nan.",
    }
