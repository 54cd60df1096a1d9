"""DuckDB reference SQL for the expected results of the ensemble queries."""

from visionframe.plans.shared_sql import (
    ALL_MANIFEST_LINES,
    FINITE_LOGITS,
    LABELLED_LINES,
    SOFTMAX,
    combined_auc,
)

_LATEST_VIEWS = f"""(
    SELECT *, {SOFTMAX} AS p
    FROM (
        SELECT * FROM view_scores
        QUALIFY row_number() OVER (PARTITION BY model, image_id, view_no ORDER BY scored_at DESC) = 1
    )
    WHERE {FINITE_LOGITS}
)"""

_MEAN_PROBABILITIES = "[avg(p[1]), avg(p[2]), avg(p[3]), avg(p[4])]"
_AVERAGED_VIEWS = f"(SELECT model, image_id, count(*)::INT AS n_views, {_MEAN_PROBABILITIES} AS p FROM {_LATEST_VIEWS} GROUP BY model, image_id)"
_CLASS_COLUMNS = (
    "p[1] AS healthy, p[2] AS multiple_diseases, p[3] AS rust, p[4] AS scab"
)
_QUALITY_METRICS = """count(*) AS n, avg((list_position(p, list_max(p)) - 1 = label)::INT) AS accuracy,
    avg(-ln(greatest(p[label + 1], 1e-15))) AS log_loss"""
_ROUNDED_PROBABILITIES = "list_transform(p, lambda v: round(v, 10))"

APPEND_SCORES = """
SELECT 'epoch' AS source, run AS scorer, split, epoch, NULL::INT AS view_no, image_id, label, logits, scored_at
FROM epoch_scores
UNION ALL
SELECT 'view', model, 'test', NULL, view_no, image_id, NULL, logits, scored_at FROM view_scores
"""

ALIGN_PREDICTIONS = f"""
WITH wanted AS (SELECT *, unnest((SELECT list(DISTINCT model) FROM view_scores)) AS model FROM {ALL_MANIFEST_LINES}),
scored AS (SELECT model, image_id, count(*) AS views, arg_min(logits, view_no) AS z FROM {_LATEST_VIEWS} GROUP BY ALL)
SELECT manifest, line_no, model, image_id, label, coalesce(views, 0)::INT AS n_views,
    z[1] AS z0, z[2] AS z1, z[3] AS z2, z[4] AS z3
FROM wanted LEFT JOIN scored USING (model, image_id)
"""

TTA_AVERAGE = (
    f"SELECT model, image_id, n_views, {_CLASS_COLUMNS} FROM {_AVERAGED_VIEWS}"
)

ENSEMBLE_BLEND = f"""
WITH weights(blend, model, w) AS (
    VALUES ('equal', 'densenet', 0.5), ('equal', 'resnet', 0.5),
        ('weighted', 'densenet', 0.75), ('weighted', 'resnet', 0.25)
)
SELECT blend, image_id, count(*)::INT AS n_models, sum(w * p[1]) / sum(w) AS healthy,
    sum(w * p[2]) / sum(w) AS multiple_diseases, sum(w * p[3]) / sum(w) AS rust, sum(w * p[4]) / sum(w) AS scab
FROM {_AVERAGED_VIEWS} JOIN weights USING (model) GROUP BY blend, image_id
"""

TTA_GAIN = f"""
WITH complete AS (
    SELECT * FROM {_LATEST_VIEWS} WHERE view_no BETWEEN 0 AND 4 QUALIFY count(*) OVER (PARTITION BY model, image_id) = 5
), prefixes AS (
    SELECT model, image_id, n_views, {_MEAN_PROBABILITIES} AS p
    FROM (SELECT *, unnest(range(view_no + 1, 6))::INT AS n_views FROM complete) GROUP BY model, image_id, n_views
)
SELECT model, n_views, {_QUALITY_METRICS} FROM prefixes JOIN {LABELLED_LINES} USING (image_id) GROUP BY model, n_views
"""

ENSEMBLE_WEIGHT_SEARCH = f"""
WITH trials AS (
    SELECT label, a.p AS pa, b.p AS pb, unnest(range(0, 101, 5))::INT AS densenet_pct
    FROM {LABELLED_LINES} JOIN {_AVERAGED_VIEWS} a USING (image_id) JOIN {_AVERAGED_VIEWS} b USING (image_id)
    WHERE a.model = 'densenet' AND b.model = 'resnet'
), blends AS (
    SELECT *, list_transform(pa, lambda v, k: densenet_pct / 100 * v + (1 - densenet_pct / 100) * pb[k]) AS p
    FROM trials
)
SELECT densenet_pct, n, log_loss, combined_auc, combined_auc IS NOT NULL
    AND row_number() OVER (ORDER BY round(combined_auc, 9) DESC NULLS LAST, densenet_pct) = 1 AS is_best
FROM (SELECT densenet_pct, {_QUALITY_METRICS} FROM blends GROUP BY densenet_pct)
JOIN {combined_auc("blends", "densenet_pct", _ROUNDED_PROBABILITIES)} USING (densenet_pct)
"""

ENSEMBLE_PAIR_RANKING = f"""
WITH blends AS (
    SELECT a.model AS model_a, b.model AS model_b, label, list_transform(a.p, lambda v, k: (v + b.p[k]) / 2) AS p
    FROM {LABELLED_LINES} JOIN {_AVERAGED_VIEWS} a USING (image_id) JOIN {_AVERAGED_VIEWS} b USING (image_id)
    WHERE a.model < b.model
)
SELECT *, (row_number() OVER (ORDER BY round(combined_auc, 9) DESC NULLS LAST, model_a, model_b))::INT AS place
FROM (SELECT model_a, model_b, {_QUALITY_METRICS} FROM blends GROUP BY model_a, model_b)
JOIN {combined_auc("blends", "model_a, model_b", _ROUNDED_PROBABILITIES)} USING (model_a, model_b)
"""

SUBMISSION_LINES = f"""
SELECT row_number() OVER (ORDER BY line_no) - 1 AS position, {_CLASS_COLUMNS}, image_id
FROM test_manifest LEFT JOIN (SELECT * FROM {_AVERAGED_VIEWS} WHERE model = 'densenet') USING (image_id)
WHERE image_id IS NOT NULL
"""
