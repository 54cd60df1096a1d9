"""DuckDB reference SQL for the queries on stored heads."""

from visionframe.plans.shared_sql import LABELLED_LINES, LOG_SOFTMAX, combined_auc

_HEAD_SCORES = """(
    SELECT model, epoch, image_id,
        CASE WHEN len(features) = w.shape[2] AND len(list_filter(features, lambda x: isfinite(x))) = w.shape[2]
        THEN list_transform(b.vals, lambda bias, k: bias + list_sum(
            list_transform(features, lambda x, i: x::DOUBLE * w.vals[(k - 1) * w.shape[2] + i])
        )) END AS logits
    FROM (SELECT DISTINCT ON (image_id, model) * FROM leaf_features)
    JOIN (SELECT * FROM checkpoints WHERE param = 'head.weight') w USING (model)
    JOIN (SELECT * FROM checkpoints WHERE param = 'head.bias') b USING (model, epoch)
)"""

FEATURE_SCORES = f"""
SELECT model, image_id, logits[1] AS z0, logits[2] AS z1, logits[3] AS z2, logits[4] AS z3,
    (list_position(logits, list_max(logits)) - 1)::INT AS prediction
FROM {_HEAD_SCORES} WHERE epoch = 29
"""

CHECKPOINT_SELECTION = f"""
WITH examples AS (SELECT * FROM {_HEAD_SCORES} JOIN {LABELLED_LINES} USING (image_id) WHERE logits IS NOT NULL),
quality AS (
    SELECT model, epoch, count(*) AS n, avg(-{LOG_SOFTMAX}[label + 1]) AS loss,
        avg((list_position(logits, list_max(logits)) - 1 = label)::INT) AS accuracy
    FROM examples GROUP BY model, epoch
)
SELECT *, combined_auc IS NOT NULL
    AND row_number() OVER (PARTITION BY model ORDER BY round(combined_auc, 9) DESC NULLS LAST, epoch) = 1 AS is_best
FROM quality JOIN {combined_auc("examples", "model, epoch", "logits")} USING (model, epoch)
"""

NEWEST_CHECKPOINTS = """
SELECT model, param, epoch, shape, len(vals)::INT AS n_values, vals
FROM checkpoints QUALIFY epoch = max(epoch) OVER (PARTITION BY model)
"""
