"""Tests for the physical plan properties that determine how queries scale."""

import re

import pytest

from tests.support.compare import executed_plan
from visionframe.operators import ordering
from visionframe.plans import (
    ensembles,
    evaluation,
    histories,
    images,
    manifests,
    scoring,
)

pytestmark = pytest.mark.usefixtures("scattered")


def parametrize_queries(*queries):
    return pytest.mark.parametrize("query", queries, ids=lambda query: query.__name__)


def find_shuffles(plan):
    return re.findall(r"\bExchange (\w+)", plan)


@parametrize_queries(
    evaluation.class_probabilities,
    evaluation.predicted_class,
    evaluation.example_losses,
    manifests.label_decode,
)
def test_row_wise_queries_avoid_shuffles_and_interpreted_lambdas(spark, sample, query):
    assert not re.search(
        "Exchange|lambda|Python|Arrow", executed_plan(query(spark, sample))
    )


@parametrize_queries(
    evaluation.accuracy,
    evaluation.f1_scores,
    evaluation.confusion_matrix,
    evaluation.roc_auc_approx,
)
def test_aggregate_metrics_shuffle_partial_aggregates_once_and_prune_image_id(
    spark, sample, query
):
    plan = executed_plan(query(spark, sample))
    assert (
        find_shuffles(plan) == ["hashpartitioning"]
        and "partial_" in plan
        and "image_id" not in plan
    )


@parametrize_queries(
    evaluation.evaluation_report,
    evaluation.best_epoch_confusion,
    evaluation.worst_errors,
    ensembles.align_predictions,
    ensembles.ensemble_blend,
    ensembles.tta_gain,
    histories.running_best,
    histories.checkpoint_retention,
    manifests.dataset_audit,
    manifests.stratified_split,
    manifests.epoch_batches,
    scoring.batch_score_features,
)
def test_tabular_queries_stay_parallel_and_in_the_jvm(spark, sample, query):
    assert not re.search(
        "SinglePartition|Cartesian|NestedLoop|Python|Arrow",
        executed_plan(query(spark, sample)),
    )


@parametrize_queries(
    images.image_normalize,
    images.image_variants,
    images.image_max_pool,
    scoring.batch_score,
)
def test_pixel_queries_use_one_python_stage_and_no_keyed_shuffle(spark, sample, query):
    plan = executed_plan(query(spark, sample))
    assert plan.count("MapInArrow") == 1 and set(find_shuffles(plan)) <= {
        "RoundRobinPartitioning"
    }


@parametrize_queries(evaluation.worst_errors, histories.best_epoch)
def test_split_filter_is_pushed_down_to_scan(spark, sample, query):
    assert re.search(
        r"PushedFilters: \[[^\]]*EqualTo\(split,valid\)",
        executed_plan(query(spark, sample)),
    )


def test_ranking_shuffles_small_groups_once_and_range_partitions_large_groups(
    spark, sample, monkeypatch
):
    assert find_shuffles(
        executed_plan(evaluation.roc_auc_per_class(spark, sample))
    ) == ["hashpartitioning"]
    monkeypatch.setattr(ordering, "LARGE_GROUP_ROWS", (0, 0))
    shuffles_last_to_first = [
        "hashpartitioning",
        "shufflepartitionidpassthrough",
        "rangepartitioning",
        "hashpartitioning",
    ]
    assert (
        find_shuffles(executed_plan(evaluation.roc_auc_per_class(spark, sample)))
        == shuffles_last_to_first
    )


def test_worst_errors_applies_group_limit_before_shuffle(spark, sample):
    assert re.search(
        "WindowGroupLimit .* 10, Partial",
        executed_plan(evaluation.worst_errors(spark, sample)),
    )
