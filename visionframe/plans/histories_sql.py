"""DuckDB reference SQL for the expected results of the history queries."""

_CURRENT_HISTORY = """(
    SELECT run, split, epoch, metric, CASE WHEN isfinite(value) THEN value END AS value FROM run_history
    QUALIFY row_number() OVER (PARTITION BY run, split, epoch, metric ORDER BY logged_at DESC) = 1
)"""

_CURRENT_STEPS = "(SELECT * FROM train_steps QUALIFY row_number() OVER (PARTITION BY run, step ORDER BY logged_at DESC) = 1)"

EPOCH_SUMMARIES = f"""
SELECT run, epoch, count(*) FILTER (good) AS n_batches, count(*) - n_batches AS n_skipped,
    coalesce(sum(batch_rows) FILTER (good), 0)::BIGINT AS n_rows, sum(loss * batch_rows) FILTER (good) / n_rows AS loss,
    max(step) AS last_step, last(lr ORDER BY step) AS last_lr
FROM (SELECT *, batch_rows > 0 AND isfinite(loss) AS good FROM {_CURRENT_STEPS}) GROUP BY run, epoch
"""

EPOCH_LOSS = f"SELECT * EXCLUDE (last_step, last_lr) FROM ({EPOCH_SUMMARIES})"

RATE_TRACES = f"""
SELECT run, row_number() OVER (PARTITION BY run ORDER BY step) AS line_no, step, lr FROM {_CURRENT_STEPS} WHERE isfinite(lr)
"""

LEARNING_CURVES = f"""
SELECT run, epoch, metric, t.value AS train_value, v.value AS valid_value, v.value - t.value AS gap
FROM (SELECT * FROM {_CURRENT_HISTORY} WHERE split = 'train') t
FULL JOIN (SELECT * FROM {_CURRENT_HISTORY} WHERE split = 'valid') v USING (run, epoch, metric)
"""

RUNNING_BEST = f"""
SELECT *, best_so_far IS DISTINCT FROM lag(best_so_far) OVER (PARTITION BY run ORDER BY epoch) AS improved
FROM (
    SELECT run, epoch, value, max(value) OVER (PARTITION BY run ORDER BY epoch) AS best_so_far
    FROM {_CURRENT_HISTORY} WHERE split = 'valid' AND metric = 'Combined ROC_AUC'
)
"""

BEST_EPOCH = f"""
SELECT run, metric, epoch, value FROM {_CURRENT_HISTORY} WHERE split = 'valid' AND value IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY run, metric ORDER BY if(metric = 'Loss', value, -value), epoch) = 1
"""

RUN_LEADERBOARD = f"""
WITH runs AS (
    SELECT run, split_part(run, '_', 1) AS model, max(value) AS best_accuracy,
        first(epoch ORDER BY value DESC, epoch) AS best_epoch, last(value ORDER BY epoch) AS final_accuracy
    FROM {_CURRENT_HISTORY} WHERE split = 'valid' AND metric = 'Accuracy' AND value IS NOT NULL GROUP BY run
)
SELECT *, row_number() OVER (ORDER BY best_accuracy DESC, lowest_loss NULLS LAST, run) AS place,
    row_number() OVER (PARTITION BY model ORDER BY best_accuracy DESC, lowest_loss NULLS LAST, run) AS model_place
FROM runs LEFT JOIN (SELECT run, value AS lowest_loss FROM ({BEST_EPOCH}) WHERE metric = 'Loss') USING (run)
"""

CHECKPOINT_RETENTION = f"""
WITH reached AS (
    SELECT run, epoch, max(value) FILTER (split = 'valid' AND metric = 'Combined ROC_AUC') AS valid_auc
    FROM {_CURRENT_HISTORY} GROUP BY run, epoch
)
SELECT run, epoch, (epoch + 1) % 10 = 0 AS periodic, value IS NOT NULL AS best, valid_auc
FROM reached LEFT JOIN (SELECT * FROM ({BEST_EPOCH}) WHERE metric = 'Combined ROC_AUC') USING (run, epoch)
WHERE periodic OR best
"""

EXPORTED_HISTORIES = f"""
SELECT run, split, epoch, max(value) FILTER (metric = 'Accuracy') AS accuracy,
    max(value) FILTER (metric = 'F1 Weighted') AS f1_weighted, max(value) FILTER (metric = 'F1 Macro') AS f1_macro,
    max(value) FILTER (metric = 'F1 Micro') AS f1_micro, max(value) FILTER (metric = 'Healthy ROC_AUC') AS healthy_auc,
    max(value) FILTER (metric = 'Multi ROC_AUC') AS multi_auc, max(value) FILTER (metric = 'Rust ROC_AUC') AS rust_auc,
    max(value) FILTER (metric = 'Scab ROC_AUC') AS scab_auc,
    max(value) FILTER (metric = 'Combined ROC_AUC') AS combined_auc, max(value) FILTER (metric = 'Loss') AS loss
FROM (SELECT *, bool_or(ends_with(metric, 'ROC_AUC')) OVER (PARTITION BY run) AS logs_auc FROM {_CURRENT_HISTORY})
WHERE metric IN ('Accuracy', 'Loss')
    OR logs_auc AND metric IN ('Healthy ROC_AUC', 'Multi ROC_AUC', 'Rust ROC_AUC', 'Scab ROC_AUC', 'Combined ROC_AUC')
    OR NOT logs_auc AND metric IN ('F1 Weighted', 'F1 Macro', 'F1 Micro')
GROUP BY run, split, epoch
"""

_CSV_FIELD_PATTERN = '("(?:[^"]|"")*"|[^,"]*),'

CSV_LINES = f"""
WITH raw AS (
    SELECT path, modified_at, generate_subscripts(parts, 1) AS line_no,
        regexp_replace(unnest(parts), '\\r$', '') AS text
    FROM (SELECT *, string_split(content, chr(10)) AS parts FROM csv_files)
), parsed AS (
    SELECT *, CASE WHEN regexp_full_match(text || ',', '(?:{_CSV_FIELD_PATTERN})+') THEN list_transform(
        regexp_extract_all(text || ',', '{_CSV_FIELD_PATTERN}', 1), lambda f: if(f LIKE '"%', replace(f[2:-2], '""', '"'), f)
    ) END AS fields
    FROM raw
)
SELECT * FROM parsed JOIN (SELECT path, fields AS header FROM parsed WHERE line_no = 1) USING (path)
WHERE line_no > 1 AND text <> ''
"""

RESULT_VALUES = f"""
WITH good AS (
    SELECT *, try_cast(fields[1] AS INT) AS epoch, regexp_extract(
        path, '(?s)^results/(?:.*/)?([^/]+)_(train|valid)_results(?:_([A-Za-z]+))?[.]csv$', ['run', 'split', 'loss']
    ) AS name
    FROM ({CSV_LINES})
    WHERE header[1] = 'Epoch' AND len(fields) = len(header) AND regexp_full_match(fields[1], '[0-9]{{1,9}}')
    QUALIFY row_number() OVER (PARTITION BY path, epoch ORDER BY line_no DESC) = 1
)
SELECT path, epoch, header[i] AS metric, name.run, name.split, nullif(name.loss, '') AS loss_name,
    CASE WHEN regexp_full_match(fields[i], '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
        AND isfinite(try_cast(fields[i] AS DOUBLE)) THEN try_cast(fields[i] AS DOUBLE) END AS value,
    modified_at
FROM (SELECT *, unnest(range(2, len(header) + 1)) AS i FROM good WHERE name.run <> '')
QUALIFY row_number() OVER (PARTITION BY path, epoch, header[i] ORDER BY i) = 1
"""

MERGED_HISTORY = f"""
WITH reruns AS (
    SELECT run, split, epoch, metric, value, path AS source_path FROM ({RESULT_VALUES})
    QUALIFY rank() OVER (PARTITION BY run, split ORDER BY modified_at DESC, path DESC) = 1
)
SELECT * FROM reruns UNION ALL SELECT *, NULL FROM {_CURRENT_HISTORY} ANTI JOIN reruns USING (run, split)
"""
