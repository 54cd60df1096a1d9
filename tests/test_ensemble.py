"""Tests for test-time augmentation (TTA) averaging, model blending and ensemble weight fitting."""

import numpy as np
import pytest

from tests.support import naive
from visionframe.operators.ensemble import average_views, blend_models
from visionframe.operators.ensemble_tuning import fit_weights
from visionframe.plans import ensembles


def log_loss(true_class_probs, weights):
    return -np.log(np.maximum(true_class_probs @ weights, 1e-15)).mean()


def assert_optimal(rows, true_class_probs):
    """Assert that the fitted weights do as well as expectation-maximization, a slow but reliable reference."""
    weights = np.array([row.weight for row in rows])
    em_weights = np.full(len(rows), 1 / len(rows))
    usable_probs = true_class_probs[true_class_probs.max(axis=1) > 1e-15]
    for _ in range(20_000 if len(usable_probs) else 0):
        em_weights *= (usable_probs / (usable_probs @ em_weights)[:, None]).mean(axis=0)
    assert weights.min() >= 0 and weights.sum() == pytest.approx(1)
    assert [(row.n, row.log_loss) for row in rows] == [
        (len(true_class_probs), pytest.approx(log_loss(true_class_probs, weights)))
    ] * len(rows)
    assert (
        log_loss(true_class_probs, weights)
        <= log_loss(true_class_probs, em_weights) + 1e-4
    )


def test_views_are_averaged_after_softmax(spark):
    rows = [("m", "a", [2.0, 0.0, 0.0, 0.0]), ("m", "a", [0.0, 0.0, 3.0, 1.0])]
    [row] = average_views(
        spark.createDataFrame(
            rows, "model string, image_id string, logits array<double>"
        )
    ).collect()
    assert row.probabilities == pytest.approx(
        [0.375775, 0.068286, 0.453016, 0.102923], abs=1e-6
    )


@pytest.mark.parametrize(
    "blends", [{}, {"b": {}}, {"b": {"m": 0.0}}, {"b": {"m": 1.0, "n": -1.0}}]
)
def test_rejects_empty_or_non_positive_blend_weights(spark, blends):
    with pytest.raises(ValueError, match="positive weights"):
        blend_models(spark.range(0), blends)


@pytest.mark.parametrize("folder", ["awkward", "sample"])
def test_fitted_weights_are_optimal_for_logged_scores(spark, request, folder):
    tables = request.getfixturevalue(folder)
    rows = ensembles.ensemble_weight_fit(spark, tables).collect()
    tta_probs = {
        row[:2]: row[3:] for row in ensembles.tta_average(spark, tables).collect()
    }
    true_class_probs = [
        [tta_probs[row.model, image_id][label] for row in rows]
        for _, image_id, label in naive.lines(tables)
        if all((row.model, image_id) in tta_probs for row in rows)
    ]
    assert len(rows) == 6
    assert_optimal(rows, np.array(true_class_probs))


@pytest.mark.parametrize(
    "hits",
    [
        pytest.param([[0.9, 0.2, 0.1]], id="one example"),
        pytest.param([[0.5, 0.5, 0.5], [0.1, 0.1, 0.1]], id="identical models"),
        pytest.param(
            [[0.9, 0.1, 0.0]] * 200 + [[0.0, 1.0, 0.0]],
            id="a poor model saves one example",
        ),
        pytest.param(
            [[0.0, 0.0, 0.0], [0.7, 0.1, 0.3], [0.1, 0.6, 0.3]],
            id="an example that all miss",
        ),
        pytest.param([[0.0, 0.0, 0.0]], id="nothing to gain"),
    ],
)
def test_fitted_weights_are_optimal_in_degenerate_cases(spark, hits):
    rows = [
        (model, str(i), [p, 1 - p, 0.0, 0.0])
        for i, probs in enumerate(hits)
        for model, p in zip("abc", probs)
    ]
    averaged_df = spark.createDataFrame(
        rows, "model string, image_id string, probabilities array<double>"
    )
    labels_df = averaged_df.selectExpr(
        "image_id", "0 AS label", "1 AS copies"
    ).distinct()
    assert_optimal(
        fit_weights(averaged_df, labels_df, list("abc")).collect(), np.array(hits)
    )
