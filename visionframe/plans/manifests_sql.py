"""DuckDB reference SQL for the expected results of the manifest queries."""

from visionframe.plans.shared_sql import (
    ALL_MANIFEST_LINES,
    CLASS_NAMES,
    LABELLED_LINES,
    IS_VALID_FRAME,
)

LABEL_DECODE = f"SELECT *, {CLASS_NAMES}[label + 1] AS class_name FROM {LABELLED_LINES}"

LABEL_ONE_HOT = f"""
SELECT line_no, label, (label = 0)::DOUBLE AS healthy, (label = 1)::DOUBLE AS multiple_diseases,
    (label = 2)::DOUBLE AS rust, (label = 3)::DOUBLE AS scab
FROM {LABELLED_LINES}
"""

CLASS_DISTRIBUTION = f"""
SELECT k::INT AS label, {CLASS_NAMES}[k + 1] AS class_name,
    (SELECT coalesce([sum(healthy), sum(multiple_diseases), sum(rust), sum(scab)][k + 1], 0)
        FROM train_manifest)::BIGINT AS indicator_sum,
    coalesce(lines, 0) AS n, n / nullif((SELECT count(*) FROM train_manifest), 0) AS share
FROM range(4) classes(k)
LEFT JOIN (SELECT label AS k, count(*) AS lines FROM {LABELLED_LINES} GROUP BY label) USING (k)
"""

IMAGE_PATHS = f"""
SELECT manifest, line_no, image_id, 'images/' || image_id || '.jpg' AS path, files.path IS NOT NULL AS found
FROM {ALL_MANIFEST_LINES} LEFT JOIN image_files files ON files.path = 'images/' || image_id || '.jpg'
"""

DATASET_AUDIT = f"""
WITH lines AS (
    SELECT *, row_number() OVER (PARTITION BY manifest, image_id ORDER BY line_no) AS occurrence
    FROM {ALL_MANIFEST_LINES} LEFT JOIN image_files ON path = 'images/' || image_id || '.jpg'
)
SELECT manifest, line_no, 'no_id' AS problem, image_id FROM lines WHERE image_id IS NULL
UNION ALL SELECT manifest, line_no, 'repeated_id', image_id FROM lines WHERE image_id IS NOT NULL AND occurrence > 1
UNION ALL SELECT manifest, line_no, 'no_file', image_id FROM lines WHERE image_id IS NOT NULL AND path IS NULL
UNION ALL SELECT manifest, line_no, 'empty_file', image_id FROM lines WHERE octet_length(content) = 0
UNION ALL SELECT 'train', line_no, 'not_one_hot', image_id FROM train_manifest
    WHERE concat_ws(' ', healthy, multiple_diseases, rust, scab) NOT IN ('1 0 0 0', '0 1 0 0', '0 0 1 0', '0 0 0 1')
"""

CLASS_EXEMPLARS = f"""
SELECT label, {CLASS_NAMES}[label + 1] AS class_name, count(*) OVER (PARTITION BY label) AS n_candidates,
    line_no, image_id, height, width
FROM {LABELLED_LINES} JOIN leaf_images USING (image_id)
WHERE {IS_VALID_FRAME}
QUALIFY row_number() OVER (PARTITION BY label ORDER BY line_no) = 1
"""

SPLIT_SIZES = """
WITH sizes AS (
    SELECT 'train' AS split, count(image_id) - ceil(count(image_id) / 5)::BIGINT AS n_rows FROM train_manifest
    UNION ALL SELECT 'valid', ceil(count(image_id) / 5)::BIGINT FROM train_manifest
    UNION ALL SELECT 'test', count(image_id) FROM test_manifest
)
SELECT split, n_rows, ceil(n_rows / 16)::BIGINT AS n_batches,
    (n_rows - 16 * greatest(n_batches - 1, 0))::INT AS last_batch_rows,
    CASE split WHEN 'train' THEN n_rows * 30 // 16 END AS total_steps,
    CASE split WHEN 'train' THEN n_rows * 5 / 16 END AS warmup_steps
FROM sizes
"""

ORDERED_BATCHES = """
SELECT *, position // 16 AS batch_id, (count(*) OVER (PARTITION BY position // 16))::INT AS batch_rows
FROM (SELECT *, row_number() OVER (ORDER BY line_no) - 1 AS position FROM test_manifest WHERE image_id IS NOT NULL)
"""
