"""DuckDB reference SQL for the expected results of the evaluation queries."""

from visionframe.plans.shared_sql import (
    CLASS_NAMES,
    FINITE_LOGITS,
    LOG_SOFTMAX,
    SOFTMAX,
    class_aucs,
    combined_auc,
)

_PASS_KEY = "run, split, epoch"
_PREDICTION = "(list_position(logits, list_max(logits)) - 1)::INT"

_EVALUATED_ROWS = f"""(
    SELECT *, {_PREDICTION} AS prediction, {LOG_SOFTMAX} AS logp,
        -logp[label + 1] AS loss, 0.9 * loss - 0.1 * list_avg(logp) AS smoothed_loss
    FROM epoch_scores WHERE {FINITE_LOGITS} AND label BETWEEN 0 AND 3
)"""

_CONFUSION_MATRICES = f"""(
    SELECT {_PASS_KEY}, list_transform(range(16), lambda c: coalesce(cells[c], 0)::BIGINT) AS confusion
    FROM (SELECT {_PASS_KEY}, histogram(4 * label + prediction) AS cells FROM {_EVALUATED_ROWS} GROUP BY ALL)
)"""

CLASS_PROBABILITIES = f"""
SELECT {_PASS_KEY}, image_id, exp(logp[1]) AS p0, exp(logp[2]) AS p1, exp(logp[3]) AS p2, exp(logp[4]) AS p3,
    logp[1] AS logp0, logp[2] AS logp1, logp[3] AS logp2, logp[4] AS logp3
FROM (SELECT *, CASE WHEN {FINITE_LOGITS} THEN {LOG_SOFTMAX} END AS logp FROM epoch_scores)
"""

PREDICTED_CLASS = f"""
SELECT {_PASS_KEY}, image_id, label, CASE WHEN {FINITE_LOGITS} THEN {_PREDICTION} END AS prediction,
    {CLASS_NAMES}[prediction + 1] AS class_name, CASE WHEN label BETWEEN 0 AND 3 THEN prediction = label END AS correct
FROM epoch_scores
"""

EXAMPLE_LOSSES = (
    f"SELECT {_PASS_KEY}, image_id, label, loss, smoothed_loss FROM {_EVALUATED_ROWS}"
)

ACCURACY = f"""
SELECT {_PASS_KEY}, count(correct) AS n, count(*) - n AS n_skipped, count(*) FILTER (correct) AS n_correct,
    n_correct / nullif(n, 0) AS accuracy
FROM ({PREDICTED_CLASS}) GROUP BY {_PASS_KEY}
"""

CONFUSION_MATRIX = f"""
SELECT {_PASS_KEY}, (cell // 4)::INT AS label, (cell % 4)::INT AS prediction, n
FROM (SELECT {_PASS_KEY}, unnest(range(16)) AS cell, unnest(confusion) AS n FROM {_CONFUSION_MATRICES})
"""

F1_SCORES = f"""
WITH per_class AS (
    SELECT {_PASS_KEY}, k, count(*) FILTER (label = k AND prediction = k) AS tp,
        count(*) FILTER (label <> k AND prediction = k) AS fp, count(*) FILTER (label = k AND prediction <> k) AS fn,
        coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1
    FROM (SELECT *, unnest(range(4)) AS k FROM {_EVALUATED_ROWS}) GROUP BY {_PASS_KEY}, k
)
SELECT {_PASS_KEY}, sum(tp + fn)::BIGINT AS n, max(f1) FILTER (k = 0) AS f1_healthy, max(f1) FILTER (k = 1) AS f1_multi,
    max(f1) FILTER (k = 2) AS f1_rust, max(f1) FILTER (k = 3) AS f1_scab, sum(f1 * (tp + fn)) / n AS f1_weighted,
    avg(f1) AS f1_macro, 2 * sum(tp) / sum(2 * tp + fp + fn) AS f1_micro
FROM per_class GROUP BY {_PASS_KEY}
"""

CROSS_ENTROPY = f"SELECT {_PASS_KEY}, count(*) AS n, avg(loss) AS loss FROM {_EVALUATED_ROWS} GROUP BY ALL"

LABEL_SMOOTHING_LOSS = f"""
SELECT {_PASS_KEY}, count(*) AS n, avg(smoothed_loss) AS loss_mean, sum(smoothed_loss) AS loss_sum
FROM {_EVALUATED_ROWS} GROUP BY ALL
"""

ROC_AUC_PER_CLASS = f"SELECT * FROM {class_aucs(_EVALUATED_ROWS, _PASS_KEY, 'logits')}"

_ROUNDED_SOFTMAX = f"list_transform({SOFTMAX}, lambda p: round(p, 10))"

ROC_AUC_MEAN = f"""
SELECT {_PASS_KEY}, n, raw.combined_auc, submitted.combined_auc AS combined_auc_probs
FROM ({CROSS_ENTROPY})
JOIN {combined_auc(_EVALUATED_ROWS, _PASS_KEY, "logits")} raw USING ({_PASS_KEY})
JOIN {combined_auc(_EVALUATED_ROWS, _PASS_KEY, _ROUNDED_SOFTMAX)} submitted USING ({_PASS_KEY})
"""

EVALUATION_REPORT = f"""
SELECT {_PASS_KEY}, n, loss, loss_mean AS smoothed_loss, accuracy, f1_weighted, f1_macro, f1_micro,
    aucs[1] AS healthy_auc, aucs[2] AS multi_auc, aucs[3] AS rust_auc, aucs[4] AS scab_auc,
    (aucs[1] + aucs[2] + aucs[3] + aucs[4]) / 4 AS combined_auc, confusion
FROM ({CROSS_ENTROPY})
JOIN ({LABEL_SMOOTHING_LOSS}) USING ({_PASS_KEY}, n)
JOIN ({ACCURACY}) USING ({_PASS_KEY}, n)
JOIN ({F1_SCORES}) USING ({_PASS_KEY}, n)
JOIN (SELECT {_PASS_KEY}, list(auc ORDER BY class_index) AS aucs FROM ({ROC_AUC_PER_CLASS}) GROUP BY ALL) USING ({_PASS_KEY})
JOIN {_CONFUSION_MATRICES} USING ({_PASS_KEY})
"""

BEST_EPOCH_CONFUSION = f"""
WITH best AS (
    SELECT * FROM {combined_auc(_EVALUATED_ROWS, _PASS_KEY, "logits")}
    WHERE split = 'valid' AND combined_auc IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY run ORDER BY round(combined_auc, 9) DESC, epoch) = 1
)
SELECT run, label, prediction, epoch, combined_auc, n FROM best JOIN ({CONFUSION_MATRIX}) USING ({_PASS_KEY})
"""

WORST_ERRORS = f"""
WITH last_pass AS (
    SELECT *, list_max(logits) - logits[label + 1] AS margin FROM {_EVALUATED_ROWS}
    WHERE split = 'valid' AND image_id IS NOT NULL
    QUALIFY epoch = max(epoch) OVER (PARTITION BY run)
), errors AS (
    SELECT * FROM last_pass WHERE prediction <> label
    QUALIFY row_number() OVER (PARTITION BY run, image_id ORDER BY margin DESC, label, prediction) = 1
)
SELECT run, (row_number() OVER (PARTITION BY run ORDER BY margin DESC, image_id))::INT AS place,
    epoch, image_id, label, prediction, margin
FROM errors QUALIFY place <= 10
"""
