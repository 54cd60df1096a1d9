import math
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    with_conflicting_columns,
)
from tests.support import naive
from visionframe.defaults import SEED
from visionframe.llm import queries
from visionframe.llm.toxicity import (
    FtrlOptimizer,
    NgramHasher,
    drop_toxic,
    fit_toxicity,
    log_count_ratios,
)
from visionframe.runtime import create_small_dataframe

LABELS_SCHEMA = "doc_id long, toxic int"


def make_comment(seed, is_toxic):
    """Build a synthetic comment. Both classes use the same words, so only a skip-gram distinguishes them."""
    filler = random_text(seed + 10_000, 1)
    middle = f"you {filler} turnip" if is_toxic else f"turnip {filler} you"
    return f"{random_text(seed, 20)} {middle} {random_text(-seed, 5)}"


@pytest.fixture(scope="module")
def model(spark):
    docs = documents(spark, [make_comment(i, i % 4 == 0) for i in range(600)] + [None])
    labels = [(i, int(i % 4 == 0)) for i in range(602)] + [(0, 1), (None, 1), (1, None)]
    labels = with_conflicting_columns(
        create_small_dataframe(spark, labels, LABELS_SCHEMA), ["text"]
    )
    return fit_toxicity(with_conflicting_columns(docs, ["label", "toxic"]), labels)


def test_two_ftrl_steps_match_manual_calculation():
    # Step 1: p = 1/2, so z = -1/2 and n = 1/4. The feature and the bias each get weight (1/2 - 0.1) / 2.
    gradient = 1 / (1 + math.exp(-0.4)) - 1
    sqrt_n = math.sqrt(0.25 + gradient**2)
    z = -0.5 + gradient - (sqrt_n - 0.5) * 0.2
    weight = (-z - 0.1) / (1 + sqrt_n + 0.5)
    fitted = FtrlOptimizer(alpha=1, beta=1, l1=0.1, l2=0.5, epochs=2).fit(
        [np.array([1])], [1], size=2
    )
    assert fitted.tolist() == pytest.approx([0, weight, weight])


def test_ftrl_matches_published_per_coordinate_algorithm():
    rng = np.random.default_rng(0)
    shuffle_rng = np.random.default_rng(SEED)
    examples = [np.flatnonzero(rng.random(30) < 0.2) for _ in range(200)]
    labels = [int(3 in features or 7 in features) for features in examples]
    values = [*rng.uniform(0.5, 2, 30), 1.0]
    z, n = defaultdict(float), defaultdict(float)

    def compute_weight(i):
        return (
            0
            if abs(z[i]) <= 3
            else -(z[i] - math.copysign(3, z[i])) / ((1 + math.sqrt(n[i])) / 0.5 + 0.01)
        )

    for row in (row for _ in range(3) for row in shuffle_rng.permutation(200)):
        weights = {i: compute_weight(i) for i in [*examples[row], 30]}
        probability = 1 / (
            1 + math.exp(0.7 - sum(weight * values[i] for i, weight in weights.items()))
        )
        for i, weight in weights.items():
            gradient = (probability - labels[row]) * values[i]
            z[i] += (
                gradient
                - (math.sqrt(n[i] + gradient**2) - math.sqrt(n[i])) / 0.5 * weight
            )
            n[i] += gradient**2
    fitted = FtrlOptimizer(alpha=0.5, l1=3, epochs=3).fit(
        examples, labels, 30, -0.7, np.array(values[:30])
    )
    assert (
        fitted.tolist()
        == pytest.approx([compute_weight(i) * values[i] for i in range(31)], abs=1e-4)
        and 0 in fitted
    )


def test_scores_sum_weights_over_distinct_ngrams(spark, model):
    texts = [make_comment(1, True) * 3, make_comment(2, False), *EDGE_CASE_TEXTS]
    weights = dict(zip(model.features, model.weights))
    logits = [
        model.bias
        + sum(float(weights.get(ngram, 0)) for ngram in set(model.grams.of(text)))
        for text in texts
    ]
    scores = (
        documents(spark, texts)
        .select("doc_id", model.score(spark, F.col("text")))
        .collect()
    )
    assert [score for _, score in sorted(scores)] == pytest.approx(
        [1 / (1 + math.exp(-logit)) for logit in logits]
    )


def test_ftrl_step_with_feature_values_matches_manual_calculation():
    # p = 1/2, so feature value 4 gives z = -2, n = 4 and weight 2 / 3; feature value 0 produces no update.
    fitted = FtrlOptimizer(alpha=1, beta=1, l1=0, l2=0, epochs=1).fit(
        [np.array([0, 1])], [1], size=2, values=np.array([0, 4])
    )
    assert fitted.tolist() == pytest.approx([0, 4 * 2 / 3, 1 / 3])


def test_log_count_ratios_match_manual_calculation():
    # After adding one to each, the class n-gram totals are 5 and 3. Feature 0 is in every example, feature 3 in none.
    examples = [np.array([0, 1]), np.array([0, 2]), np.array([0, 2])]
    ratios = log_count_ratios(examples, [1, 0, 0], size=4, smoothing=8)
    assert ratios.tolist() == pytest.approx(
        np.log([4 / 3 * 5 / 7, 4 / 3, 5 / 7, 1]), abs=1e-6
    )


def test_ngrams_ignore_case_and_punctuation():
    hasher = NgramHasher()
    assert len(set(hasher.of("a b c d"))) == 4 + 3 + 2
    assert (
        hasher.of("Ärger, im “Büro”!").tolist() == hasher.of("ärger im büro").tolist()
    )


def test_learns_skip_grams_with_sparse_weights(spark, model):
    docs = with_conflicting_columns(
        documents(spark, [make_comment(1_000 + i, i < 20) for i in range(60)]),
        ["score"],
    )
    filtered_df = drop_toxic(docs, model)
    assert filtered_df.columns == docs.columns and sorted(
        row.doc_id for row in filtered_df.collect()
    ) == list(range(20, 60))
    assert len(model.features) < 20


def test_scores_edge_case_texts(spark, model):
    long_toxic_text = f"{random_text(1, 200_000)} {make_comment(1, True)}"
    scored_df = documents(
        spark, [*EDGE_CASE_TEXTS, long_toxic_text, long_toxic_text]
    ).select("doc_id", model.score(spark, F.col("text")))
    *edge_case_scores, first, second = (
        score for _, score in sorted(scored_df.collect())
    )
    assert (
        len(set(edge_case_scores)) == 1
        and 0 < edge_case_scores[0] < 0.5 < first == second <= 1
    )


def test_keeps_all_documents_when_trained_without_toxic_examples(spark):
    docs = documents(spark, EDGE_CASE_TEXTS)
    assert drop_toxic(
        docs, fit_toxicity(docs, create_small_dataframe(spark, [(3, 0)], LABELS_SCHEMA))
    ).count() == len(EDGE_CASE_TEXTS)


def test_held_out_accuracy(spark, large_sample):
    labels = {
        row["doc_id"]: row["toxic"] for row in naive.table(large_sample, "labels")
    }
    rows = queries.toxicity_scores(spark, large_sample).collect()
    clean, toxic = (
        [row.predicted for row in rows if row.held_out and labels.get(row.doc_id) == y]
        for y in (0, 1)
    )
    assert len(rows) == 10_000 and np.mean(toxic) > 0.8 and np.mean(clean) < 0.01
