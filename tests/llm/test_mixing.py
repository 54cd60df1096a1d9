from collections import Counter

import numpy as np
import pytest

from tests.llm.made_up import EDGE_CASE_TEXTS, random_text, with_conflicting_columns
from tests.support import naive
from tests.support.compare import executed_plan
from visionframe.llm import queries
from visionframe.llm.mixing import plan_curriculum
from visionframe.runtime import create_small_dataframe

DOCS = "doc_id long, text string, source string"
SCHEDULES = "source string, schedule array<double>"


def reference_targets(sizes, weights, max_epochs=3):
    capped = set()
    while True:
        remaining_budget = sum(sizes.values()) - sum(
            max_epochs * sizes[source] for source in capped
        )
        words_per_weight = remaining_budget / sum(
            weight for source, weight in weights.items() if source not in capped
        )
        targets = {
            source: (
                max_epochs * sizes[source]
                if source in capped
                else words_per_weight * weights[source]
            )
            for source in sizes
        }
        if not (
            over_cap := {
                source
                for source in sizes
                if targets[source] > max_epochs * sizes[source]
            }
        ):
            return targets
        capped |= over_cap


def test_targets_are_capped_and_redistributed_and_positions_follow_schedules(
    spark, scattered
):
    schedules = {
        "hot": [2.0, 0.0],
        "rising": [0.0, 0.0, 8.0],
        "tiny": [3.0],
        "small": [2.0, 2.0],
        None: [1.0, 3.0],
    }
    counts = {"hot": 900, "rising": 250, "tiny": 4, "small": 105, None: 200}
    sources = [source for source, count in counts.items() for _ in range(count)]
    docs = create_small_dataframe(
        spark,
        [(i, random_text(i, 5 + i % 11), source) for i, source in enumerate(sources)],
        DOCS,
    )
    rows = (
        plan_curriculum(
            docs, create_small_dataframe(spark, schedules.items(), SCHEDULES)
        )
        .summary()
        .collect()
    )

    sizes = {
        source: sum(row.size for row in rows if row.source == source)
        for source in counts
    }
    targets = reference_targets(
        sizes, {"hot": 1, "rising": 2, "tiny": 3, "small": 2, None: 2}
    )
    assert (
        targets["tiny"] == 3 * sizes["tiny"] and targets["small"] == 3 * sizes["small"]
    )
    times = np.linspace(0, 1, 2001)
    for source, schedule in schedules.items():
        source_rows = [row for row in rows if row.source == source]
        [(source_size, target)] = {(row.source_size, row.target) for row in source_rows}
        assert source_size == sizes[source] and target == pytest.approx(targets[source])
        assert abs(sum(row.taken for row in source_rows) - targets[source]) <= 0.5001
        assert np.ptp([len(row.positions) for row in source_rows]) <= 1
        cumulative_weight = np.interp(
            times, np.linspace(0, 1, len(schedule)), schedule
        ).cumsum()
        for time, share in zip(
            times[::200], cumulative_weight[::200] / cumulative_weight[-1], strict=True
        ):
            sampled_words = sum(
                row.size
                for row in source_rows
                for position in row.positions
                if position <= time
            )
            assert abs(sampled_words - share * targets[source]) <= 15


def test_stream_is_sorted_and_independent_of_partitioning(spark):
    docs = create_small_dataframe(
        spark, [(i, random_text(i, 10), "ab"[i % 4 == 0]) for i in range(80)], DOCS
    )
    schedules = create_small_dataframe(spark, [("a", [1.0]), ("b", [1.0])], SCHEDULES)
    first, second = (
        plan_curriculum(df, schedules).arrange(df).collect()
        for df in (docs, docs.repartition(7))
    )
    assert first == second and [row.position for row in first] == sorted(
        row.position for row in first
    )
    assert Counter((row.source, row.epoch) for row in first) == {
        ("a", 0): 40,
        ("b", 0): 20,
        ("b", 1): 20,
    }


def test_truncates_oversized_document_to_meet_target(spark):
    texts = [
        " " + random_text(0, 20_000).replace(" ", " \n"),
        *(random_text(i, 100) for i in range(1, 81)),
    ]
    docs = create_small_dataframe(
        spark, [(i, text, "ab"[i > 20]) for i, text in enumerate(texts)], DOCS
    )
    plan = plan_curriculum(
        docs,
        create_small_dataframe(spark, [("a", [1.0]), ("b", [2.0])], SCHEDULES),
        budget_share=0.75,
    )
    stream = plan.arrange(docs).collect()
    word_counts = Counter()
    for row in stream:
        word_counts[row.source] += len(row.text.split())
        assert f"{texts[row.doc_id]} ".startswith(f"{row.text} ")
    assert (
        word_counts
        == dict(plan.summary().groupBy("source").sum("taken").collect())
        == {"a": 7_000, "b": 14_000}
    )
    assert [row.doc_id for row in stream if row.text != texts[row.doc_id]] == [0]


def test_handles_edge_case_rows(spark):
    rows = [(i, text, "a") for i, text in enumerate(EDGE_CASE_TEXTS)] + [
        (None, "no id", "a"),
        (8, "no schedule", "b"),
    ]
    rows += [(9, random_text(1, 200_000), "a")] * 2
    docs = with_conflicting_columns(
        create_small_dataframe(spark, rows, DOCS),
        ["size", "target", "epoch", "position", "_document", "draw"],
    )
    plan = plan_curriculum(
        docs,
        create_small_dataframe(
            spark, [("a", [None, 2.0, -1.0]), ("unused", [5.0])], SCHEDULES
        ),
    )
    actual = {row.doc_id: (row.size, row.taken) for row in plan.summary().collect()}
    assert [actual[doc_id] for doc_id in (0, 1, 2, 8)] == [(0, 0)] * 3 + [
        (2, 0)
    ] and actual[9][1] >= actual[9][0] == 200_000
    assert sum(taken - size for size, taken in actual.values()) == 0
    assert len(actual) == 9 and actual[None][1] >= 2
    stream = plan.arrange(docs).collect()
    word_counts = Counter(
        row.doc_id for row in stream for _ in row.text.encode().split()
    )
    assert word_counts == {
        doc_id: taken for doc_id, (_, taken) in actual.items() if taken
    }
    assert {row.size for row in stream} == {"clash"}


def test_query_matches_reference(spark, sample):
    result = queries.source_mix(spark, sample)
    rows, sizes = result.collect(), Counter()
    for doc in naive.table(sample, "documents"):
        sizes[doc["source"]] += len(doc["text"].encode().split())
    targets = reference_targets(
        sizes, {source: 1 + i % 3 for i, source in enumerate(sorted(sizes))}
    )
    assert len(rows) == 1000 and all(row.taken <= 3 * row.size for row in rows)
    for source, target in targets.items():
        source_rows = [row for row in rows if row.source == source]
        assert source_rows[0].target == pytest.approx(target)
        assert abs(sum(row.taken for row in source_rows) - target) <= 0.5001
    assert "Python" not in executed_plan(result)
