"""Check cross-validated linear heads for optimality against a single-process reference."""

from collections import Counter

import numpy as np
import pytest
from numpy.testing import assert_allclose

from tests.support import naive
from visionframe.defaults import FEATURE_WIDTHS
from visionframe.operators import heads
from visionframe.plans.training import cross_validate_heads
from visionframe.sources.submissions import read_submission


def head_to_matrix(head):
    return np.column_stack([np.reshape(head.weight, (4, -1)), head.bias])


@pytest.mark.parametrize("folder", ["awkward", "sample"])
def test_every_line_is_scored_out_of_fold_by_optimal_heads(
    spark, request, tmp_path, folder
):
    tables = request.getfixturevalue(folder)
    rows = cross_validate_heads(spark, tables, str(tmp_path)).collect()
    head_rows, report = (
        spark.read.parquet(f"{tmp_path}/000001-full/{name}").collect()
        for name in ("heads", "report")
    )
    head_weights, report = {head[:2]: head_to_matrix(head) for head in head_rows}, {
        row[:2]: row for row in report
    }
    lines = naive.lines(tables)
    folds = {row.image_id: row.fold for row in rows if row.manifest == "train"}
    test_lines = sorted(
        tuple(row.values()) for row in naive.table(tables, "test_manifest")
    )
    first_labels = {image_id: label for _, image_id, label in reversed(lines)}
    fold_sizes = Counter(
        (first_labels[image_id], fold) for image_id, fold in folds.items()
    )
    assert all(
        np.ptp([fold_sizes[label, fold] for fold in range(5)]) <= 1
        for label in range(4)
    )

    expected = {}
    for model, width in FEATURE_WIDTHS.items():
        inputs = {
            key: np.append(vector, 1)
            for key, vector in naive.vectors(tables, model, width).items()
        }
        for fold in range(5):
            weights = head_weights[model, fold]
            train, holdout = (
                [
                    n
                    for n in lines
                    if n[1] in inputs and (folds[n[1]] == fold) == in_fold
                ]
                for in_fold in (0, 1)
            )
            x = np.array([inputs[line[1]] for line in train])
            y = np.array([line[2] for line in train])
            assert (
                np.linalg.norm(
                    naive.head_gradient(weights, x, y, 0.0) + 0.001 * weights
                )
                / 0.001
                <= 1e-3
            )
            holdout_probs = {
                line: naive.softmax(weights @ inputs[line[1]]) for line in holdout
            }
            expected |= {
                (model, "train", *line, fold): probs
                for line, probs in holdout_probs.items()
            }
            loss = np.mean(
                [-np.log(probs[line[2]]) for line, probs in holdout_probs.items()]
            )
            assert (report[model, fold].n, report[model, fold].loss) == pytest.approx(
                (len(holdout), loss)
            )
        for line in (line for line in test_lines if line[1] in inputs):
            fold_probs = [
                naive.softmax(head_weights[model, fold] @ inputs[line[1]])
                for fold in range(5)
            ]
            expected[model, "test", *line, None, None] = np.mean(fold_probs, axis=0)
    assert Counter(row[:6] for row in rows) == Counter(list(expected))
    assert_allclose(
        [row[6:] for row in rows], [expected[row[:6]] for row in rows], atol=1e-9
    )

    submission = sorted(
        read_submission(
            spark, f"{tmp_path}/000001-full/submissions/model=vgg"
        ).collect()
    )
    vgg_probs = {row.line_no: row[6:] for row in rows if row[:2] == ("vgg", "test")}
    expected_submission = [
        (*vgg_probs.get(line_no, [None] * 4), image_id)
        for line_no, image_id in test_lines
        if image_id is not None
    ]
    assert [line[1:] for line in submission] == expected_submission


def test_solvers_agree_and_head_without_training_examples_is_zero(spark, monkeypatch):
    columns = (
        "IF(id < 40, 'a', 'b') model",
        "int(id < 20) fold",
        "int(id % 4) label",
        "1 + id % 3 copies",
    )
    examples_df = spark.range(50, numPartitions=1).selectExpr(
        *columns, "array(sin(id), 3 + cos(id * id)) features"
    )

    def fit_heads():
        return [
            head_to_matrix(head)
            for head in sorted(
                heads.fit_fold_heads(
                    examples_df, {"a": 2, "b": 2}, 2, 4, 0.05
                ).collect()
            )
        ]

    newton_heads = fit_heads()
    monkeypatch.setattr(heads, "NEWTON_WEIGHTS", 0)
    assert_allclose(fit_heads(), newton_heads, atol=2e-4)
    assert [weights.any() for weights in newton_heads] == [True, True, False, True]
