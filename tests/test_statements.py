"""Test that each query with a SQL equivalent returns the same rows as that SQL does in DuckDB."""

import pytest

from tests.support.compare import assert_same_rows, run_sql
from visionframe.plans import (
    ensembles,
    ensembles_sql,
    evaluation,
    evaluation_sql,
    histories,
    histories_sql,
    manifests,
    manifests_sql,
    scoring,
    scoring_sql,
)

SQL_BY_QUERY = {
    manifests.label_decode: manifests_sql.LABEL_DECODE,
    manifests.label_one_hot: manifests_sql.LABEL_ONE_HOT,
    manifests.class_distribution: manifests_sql.CLASS_DISTRIBUTION,
    manifests.image_paths: manifests_sql.IMAGE_PATHS,
    manifests.dataset_audit: manifests_sql.DATASET_AUDIT,
    manifests.class_exemplars: manifests_sql.CLASS_EXEMPLARS,
    manifests.split_sizes: manifests_sql.SPLIT_SIZES,
    manifests.ordered_batches: manifests_sql.ORDERED_BATCHES,
    evaluation.class_probabilities: evaluation_sql.CLASS_PROBABILITIES,
    evaluation.predicted_class: evaluation_sql.PREDICTED_CLASS,
    evaluation.example_losses: evaluation_sql.EXAMPLE_LOSSES,
    evaluation.accuracy: evaluation_sql.ACCURACY,
    evaluation.confusion_matrix: evaluation_sql.CONFUSION_MATRIX,
    evaluation.f1_scores: evaluation_sql.F1_SCORES,
    evaluation.cross_entropy: evaluation_sql.CROSS_ENTROPY,
    evaluation.label_smoothing_loss: evaluation_sql.LABEL_SMOOTHING_LOSS,
    evaluation.roc_auc_per_class: evaluation_sql.ROC_AUC_PER_CLASS,
    evaluation.roc_auc_mean: evaluation_sql.ROC_AUC_MEAN,
    evaluation.evaluation_report: evaluation_sql.EVALUATION_REPORT,
    evaluation.best_epoch_confusion: evaluation_sql.BEST_EPOCH_CONFUSION,
    evaluation.worst_errors: evaluation_sql.WORST_ERRORS,
    ensembles.append_scores: ensembles_sql.APPEND_SCORES,
    ensembles.align_predictions: ensembles_sql.ALIGN_PREDICTIONS,
    ensembles.tta_average: ensembles_sql.TTA_AVERAGE,
    ensembles.ensemble_blend: ensembles_sql.ENSEMBLE_BLEND,
    ensembles.tta_gain: ensembles_sql.TTA_GAIN,
    ensembles.ensemble_weight_search: ensembles_sql.ENSEMBLE_WEIGHT_SEARCH,
    ensembles.ensemble_pair_ranking: ensembles_sql.ENSEMBLE_PAIR_RANKING,
    ensembles.prediction_sink: ensembles_sql.SUBMISSION_LINES,
    histories.epoch_loss: histories_sql.EPOCH_LOSS,
    histories.learning_curves: histories_sql.LEARNING_CURVES,
    histories.running_best: histories_sql.RUNNING_BEST,
    histories.best_epoch: histories_sql.BEST_EPOCH,
    histories.run_leaderboard: histories_sql.RUN_LEADERBOARD,
    histories.checkpoint_retention: histories_sql.CHECKPOINT_RETENTION,
    histories.history_export: histories_sql.EXPORTED_HISTORIES,
    histories.history_upsert: histories_sql.MERGED_HISTORY,
    histories.lr_trace_sink: histories_sql.RATE_TRACES,
    scoring.batch_score_features: scoring_sql.FEATURE_SCORES,
    scoring.checkpoint_selection: scoring_sql.CHECKPOINT_SELECTION,
    scoring.checkpoint_io: scoring_sql.NEWEST_CHECKPOINTS,
}

pytestmark = pytest.mark.parametrize(
    "query", SQL_BY_QUERY, ids=lambda query: query.__name__
)


def test_matches_sql_on_sample_tables(spark, sample, query):
    assert_same_rows(query(spark, sample), run_sql(SQL_BY_QUERY[query], sample))


def test_matches_sql_on_edge_case_tables_with_many_partitions(
    spark, awkward, scattered, query
):
    assert_same_rows(query(spark, awkward), run_sql(SQL_BY_QUERY[query], awkward))


def test_matches_sql_on_empty_tables(spark, empty, query):
    assert_same_rows(query(spark, empty), run_sql(SQL_BY_QUERY[query], empty))
