"""Check metrics against hand-verified values, brute-force pair counts and MLlib, and test report customization."""

from functools import partial

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.sql import functions as F

from tests.support import naive
from tests.support.compare import assert_same_rows, executed_plan, run_sql
from visionframe.functions.scores import smoothed_cross_entropy
from visionframe.operators import auc, metrics, ordering
from visionframe.operators.evaluation import (
    auc_on_logits_and_probabilities,
    evaluate,
    prepare_for_evaluation,
)
from visionframe.plans import evaluation, evaluation_sql

KNOWN_SCORES = [
    (0, [2, 0, 0, 0]),
    (0, [1, 1, 0, 0]),
    (1, [0, 2, 1, 0]),
    (1, [0, 0, 1, 0]),
    (2, [0, 0, 3, 1]),
    (2, [3, 3, 4, 3]),
    (3, [0, 1, 0, 2]),
    (3, [1, 0, 0, 0]),
    (3, [0, 0, 0, 1]),
]

DISTRIBUTIONS = {
    "smooth": lambda z: z,
    "few values": np.sign,
    "narrow": lambda z: 1000 + z * 1e-9,
    "heavy tails": lambda z: z**15,
    "mostly tied": lambda z: np.where(np.abs(z) < 1.5, 0.0, z),
}


@pytest.fixture
def known(spark):
    rows = [(label, [float(z) for z in logits]) for label, logits in KNOWN_SCORES]
    return spark.createDataFrame(rows, "label int, logits array<double>")


def generate_scores(spark, num_rows):
    rng = np.random.default_rng(num_rows)
    labels = rng.choice(4, num_rows, p=[0.4, 0.02, 0.3, 0.28])
    logits = {
        name: transform(rng.normal(size=(num_rows, 4)) + np.eye(4)[labels])
        for name, transform in DISTRIBUTIONS.items()
    }
    pdfs = [
        pd.DataFrame({"kind": name, "label": labels, "logits": z.tolist()})
        for name, z in logits.items()
    ]
    return (
        spark.createDataFrame(
            pd.concat(pdfs), "kind string, label int, logits array<double>"
        ),
        labels,
        logits,
    )


def test_report_matches_known_values(known):
    report = evaluate(known).first().asDict()
    assert report.pop("confusion") == [2, 0, 0, 0, 0, 1, 1, 0, 0, 0, 2, 0, 1, 0, 0, 2]
    expected = {
        "n": 9,
        "loss": 0.835606,
        "accuracy": 7 / 9,
        "f1_weighted": 0.770370,
        "f1_macro": 0.766667,
    }
    expected |= {
        "f1_micro": 7 / 9,
        "healthy_auc": 0.821429,
        "multi_auc": 0.571429,
        "rust_auc": 1,
        "scab_auc": 0.638889,
    }
    assert report == pytest.approx(expected | {"combined_auc": 0.757937}, abs=1e-6)


def test_auc_differs_between_logits_and_probabilities(known):
    assert tuple(auc_on_logits_and_probabilities(known, []).first()) == pytest.approx(
        (9, 0.757937, 0.896825), abs=1e-6
    )


def test_weighted_f1_matches_mllib(known):
    predictions_df = prepare_for_evaluation(known).select(
        F.col("label").cast("double"), F.col("prediction").cast("double")
    )
    expected = MulticlassClassificationEvaluator(metricName="f1").evaluate(
        predictions_df
    )
    assert evaluate(
        known, metrics=[metrics.average_f1()]
    ).first().f1_weighted == pytest.approx(expected)


def test_accepts_custom_loss_and_both_metric_types(known):
    def classes_predicted(predictions_df, by):
        return predictions_df.groupBy(*by).agg(
            F.count_distinct("prediction").alias("classes_predicted")
        )

    custom_metrics = [
        classes_predicted,
        {"top_logit": metrics.mean_of(F.array_max("scores"))},
    ]
    scores_df = known.withColumn("fold", F.lit(None).cast("int"))
    [row] = evaluate(
        scores_df,
        ["fold"],
        loss=partial(smoothed_cross_entropy, smoothing=0.1),
        metrics=custom_metrics,
    ).collect()
    assert list(row.asDict()) == ["fold", "n", "loss", "classes_predicted", "top_logit"]
    assert tuple(row) == pytest.approx((None, 9, 0.918940, 4, 17 / 9), abs=1e-6)


def test_rejects_duplicate_metric_names(known):
    with pytest.raises(ValueError, match="must differ"):
        evaluate(known, metrics=[metrics.accuracy(), metrics.accuracy()])


@pytest.mark.parametrize("large_from", [0, 100], ids=["sliced", "whole"])
def test_weighting_by_copies_matches_repeated_rows(known, monkeypatch, large_from):
    monkeypatch.setattr(ordering, "LARGE_GROUP_ROWS", (large_from, large_from))
    weighted_df = known.withColumn("copies", F.array_max("logits").cast("int"))
    repeated_df = weighted_df.select(
        "label", "logits", F.explode(F.sequence(F.lit(1), "copies"))
    )
    assert_same_rows(evaluate(weighted_df), evaluate(repeated_df))


def test_supports_custom_classes(spark):
    rows = [
        (0, [1.0, 0.0]),
        (1, [0.0, 1.0]),
        (1, [2.0, 0.0]),
        (2, [0.0, 0.0]),
        (0, [0.0] * 4),
    ]
    report = evaluate(
        spark.createDataFrame(rows, "label int, logits array<double>"),
        classes=["oak", "elm"],
    ).first()
    assert (report.n, report.oak_auc, report.elm_auc, report.confusion) == (
        3,
        0.5,
        0.75,
        [1, 0, 1, 1],
    )


@pytest.mark.parametrize("large_from", [0, 700], ids=["sliced", "whole"])
def test_exact_auc_matches_pairwise_reference(
    spark, scattered, monkeypatch, large_from
):
    monkeypatch.setattr(ordering, "LARGE_GROUP_ROWS", (large_from, large_from))
    scores_df, labels, logits = generate_scores(spark, 700)
    rows = auc.compute_class_aucs(prepare_for_evaluation(scores_df), ["kind"]).collect()
    assert len(rows) == 4 * len(DISTRIBUTIONS)
    for row in rows:
        expected = naive.auc(
            logits[row.kind][:, row.class_index], labels == row.class_index
        )
        assert row.auc == pytest.approx(expected, abs=1e-12)


@pytest.mark.parametrize("large_from", [0, 100], ids=["all passes", "the hot pass"])
def test_range_partitioning_does_not_change_report(
    spark, awkward, scattered, monkeypatch, large_from
):
    monkeypatch.setattr(ordering, "LARGE_GROUP_ROWS", (large_from, large_from))
    report_df = evaluation.evaluation_report(spark, awkward)
    assert "rangepartitioning" in executed_plan(report_df)
    assert_same_rows(report_df, run_sql(evaluation_sql.EVALUATION_REPORT, awkward))


def assert_estimates_close(estimated, exact, group_cols):
    estimated, exact = (
        df.toPandas().set_index(group_cols).sort_index() for df in (estimated, exact)
    )
    pd.testing.assert_frame_equal(
        estimated, exact[estimated.columns], rtol=0, atol=0.01
    )


@pytest.mark.parametrize("rows", [3, 150, 30_000])
def test_approx_auc_is_within_tolerance(spark, rows):
    scores_df = generate_scores(spark, rows)[0]
    assert_estimates_close(
        auc.approx_roc_aucs(prepare_for_evaluation(scores_df), ["kind"]),
        evaluate(scores_df, ["kind"]),
        ["kind"],
    )


@pytest.mark.parametrize("folder", ["awkward", "sample"])
def test_approx_auc_is_within_tolerance_for_logged_scores(spark, request, folder):
    tables = request.getfixturevalue(folder)
    exact_df = evaluation.evaluation_report(spark, tables)
    assert_estimates_close(
        evaluation.roc_auc_approx(spark, tables), exact_df, ["run", "split", "epoch"]
    )


def test_approx_loss_quantiles_are_observed_values_within_rank_error(spark, awkward):
    losses = (
        evaluation.example_losses(spark, awkward)
        .toPandas()
        .groupby(["run", "split", "epoch"])
        .loss
    )
    rows = evaluation.loss_quantiles_approx(spark, awkward).collect()
    assert len(rows) == losses.ngroups
    for row in rows:
        group_losses = np.sort(losses.get_group(row[:3]))
        assert (row.n, row.max_loss) == (len(group_losses), group_losses[-1])
        for quantile, estimate in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            assert (
                np.abs(
                    np.flatnonzero(group_losses == estimate) + 1 - quantile * row.n
                ).min()
                <= 0.001 * row.n + 1
            )
