"""SQL expressions and subqueries shared by the DuckDB reference queries."""

CLASS_NAMES = "['healthy', 'multiple_diseases', 'rust', 'scab']"

FINITE_LOGITS = "coalesce(len(logits) = 4 AND len(list_filter(logits, lambda z: isfinite(z))) = 4, false)"
SHIFTED_LOG_SUM_EXP = (
    "ln(list_sum(list_transform(logits, lambda v: exp(v - list_max(logits)))))"
)
LOG_SOFTMAX = (
    f"list_transform(logits, lambda z: z - list_max(logits) - {SHIFTED_LOG_SUM_EXP})"
)
SOFTMAX = """list_transform(logits, lambda z:
    exp(z - list_max(logits)) / list_sum(list_transform(logits, lambda v: exp(v - list_max(logits)))))"""

IS_VALID_FRAME = """coalesce(height > 0 AND width > 0 AND n_channels IN (1, 3, 4)
    AND octet_length(pixels) = height::HUGEINT * width * n_channels, false)"""

LABELLED_LINES = """(
    SELECT line_no, image_id, (list_position(marks, list_max(marks)) - 1)::INT AS label
    FROM (
        SELECT *, [coalesce(healthy, 0), coalesce(multiple_diseases, 0), coalesce(rust, 0), coalesce(scab, 0)] AS marks
        FROM train_manifest
    )
)"""

ALL_MANIFEST_LINES = f"""(
    SELECT 'train' AS manifest, line_no, image_id, label FROM {LABELLED_LINES}
    UNION ALL
    SELECT 'test', line_no, image_id, NULL FROM test_manifest
)"""


def class_aucs(examples: str, group_by: str, scores: str) -> str:
    """Build a subquery for the ROC AUC per group and class, computed from the sum of the positives' mid-ranks."""
    return f"""(
    SELECT {group_by}, k::INT AS class_index, count(*) FILTER (label = k) AS n_pos, count(*) FILTER (label <> k) AS n_neg,
        (sum(mid_rank) FILTER (label = k) - n_pos * (n_pos + 1) / 2) / nullif(n_pos * n_neg, 0) AS auc
    FROM (
        SELECT {group_by}, k, label, rank() OVER (PARTITION BY {group_by}, k ORDER BY score)
            + (count(*) OVER (PARTITION BY {group_by}, k, score) - 1) / 2 AS mid_rank
        FROM (SELECT {group_by}, label, unnest(range(4)) AS k, unnest({scores}) + 0 AS score FROM {examples})
    )
    GROUP BY {group_by}, k
)"""


def combined_auc(examples: str, group_by: str, scores: str) -> str:
    """Build a subquery for the macro-averaged AUC per group, which is null unless all four classes have an AUC."""
    return f"""(
    SELECT {group_by}, CASE WHEN count(auc) = 4 THEN avg(auc) END AS combined_auc
    FROM {class_aucs(examples, group_by, scores)} GROUP BY {group_by}
)"""
