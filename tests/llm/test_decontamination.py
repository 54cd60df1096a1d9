import hashlib
import math
import random
import re
from collections import Counter, defaultdict
from fractions import Fraction

import pytest

from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    with_conflicting_columns,
)
from tests.support import naive
from visionframe.llm import decontamination, queries
from visionframe.llm.decontamination import MatchConfig, drop_contaminated, find_leaks
from visionframe.runtime import create_small_dataframe

ITEMS_SCHEMA = "item_id long, text string"


def words_of(text):
    return tuple(
        re.findall(
            r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
        )
    )


def sliding_windows(words, length):
    return [
        words[start : start + length]
        for start in range(max(len(words) - length + 1, bool(words)))
    ]


def reference_leaks(docs, items):
    """Yield each document's id, word count, matched positions and item ids, using an index of all item windows."""
    item_ids_by_window = defaultdict(set)
    for item_id, text in items:
        for window in sliding_windows(words_of(text), 10):
            item_ids_by_window[window].add(item_id)
    lengths = {len(window) for window in item_ids_by_window}
    for doc_id, text in docs:
        words = words_of(text)
        hits = set()
        matched_ids = set()
        for length in lengths:
            for start in range(len(words) - length + 1):
                if item_ids := item_ids_by_window.get(words[start : start + length]):
                    hits.update(range(start, start + length))
                    matched_ids |= item_ids
        yield doc_id, len(words), tuple(sorted(hits)), tuple(
            sorted(matched_ids - {None})
        )


def expand_leak_spans(leaks):
    for row in leaks.collect():
        hits = tuple(
            position for span in row.spans for position in range(span.start, span.end)
        )
        assert len(hits) == row.n_hit and all(
            a.end < b.start for a, b in zip(row.spans, row.spans[1:], strict=False)
        )
        yield row.doc_id, row.n_words, hits, tuple(row.item_ids)


@pytest.mark.parametrize(
    "filter_bits", [128, 0], ids=["selective filter", "overfull filter"]
)
def test_finds_overlapping_windows_with_small_vocabulary(
    spark, scattered, monkeypatch, filter_bits
):
    monkeypatch.setattr(decontamination, "_FILTER_BITS_PER_SHINGLE", filter_bits)
    items = [
        (i, random_text(i, length, 3))
        for i, length in enumerate([4, 5, 6, 7, 9, 10, 11, 300, 900])
    ]
    items += [(20, random_text(20, 60_000)), (21, items[6][1])]
    texts = [
        random_text(100 + i, i % 40, 3) + f" {items[6][1]}" * (i % 3 == 0)
        for i in range(240)
    ]
    actual = sorted(
        expand_leak_spans(
            find_leaks(
                documents(spark, texts),
                create_small_dataframe(spark, items, ITEMS_SCHEMA),
            )
        )
    )
    assert actual == list(reference_leaks(enumerate(texts), items))
    assert 20 < sum(not hits for _, _, hits, _ in actual) < 160


def test_handles_edge_case_rows(spark):
    ten_words = "a b c d e f g h i j"
    long_text = random_text(3, 100_000)
    items = [
        (1, ten_words),
        (1, "ONE"),
        (2, None),
        (3, "..."),
        (None, "zwei wÖrter"),
        (10, ten_words),
        (10, ten_words),
        (11, long_text),
    ]
    texts = [
        ten_words.upper().replace(" ", "_"),
        ten_words[:-2],
        ten_words[2:],
        "a b c d e",
        "f g h i j",
        "b c d e f g h i j a",
        long_text,
    ]
    docs = [
        *enumerate([*EDGE_CASE_TEXTS, *texts, "zwei wörter", "one " * 50_000]),
        (None, ten_words),
        (3, "one"),
        (3, "two"),
    ]
    docs_df = with_conflicting_columns(
        create_small_dataframe(spark, docs, "doc_id long, text string"),
        ["row", "n_hit", "spans", "_document"],
    )
    benchmark_df = with_conflicting_columns(
        create_small_dataframe(spark, items, ITEMS_SCHEMA),
        ["window", "doc_id", "start"],
    )
    expected = list(reference_leaks(docs, items))
    assert Counter(
        expand_leak_spans(find_leaks(docs_df.coalesce(1), benchmark_df))
    ) == Counter(expected)
    clean_df = drop_contaminated(docs_df, benchmark_df)
    assert clean_df.columns == docs_df.columns
    assert Counter(row[:2] for row in clean_df.collect()) == Counter(
        d for d, e in zip(docs, expected) if not e[2]
    )


def test_empty_benchmark_finds_no_leaks(spark):
    leaks = find_leaks(
        documents(spark, ["two words", None]),
        create_small_dataframe(spark, [], ITEMS_SCHEMA),
    )
    assert sorted(leaks.collect()) == [(0, 2, 0, [], []), (1, 0, 0, [], [])]


def test_prefix_filter_keeps_all_partial_matches(spark):
    rng = random.Random(0)
    item = random_text(0, 40, 6)
    texts = [
        " ".join(
            "x" if rng.random() < i / 80 else word for word in item.split()[i % 9 :]
        )
        for i in range(60)
    ]
    config = MatchConfig(window_words=12, shingle_words=2, containment=Fraction(2, 3))
    expected = []
    for words in map(words_of, texts):
        hits = set()
        for start, doc_window in enumerate(sliding_windows(words, 12)):
            for item_window in sliding_windows(words_of(item), 12):
                if sum(
                    a == b
                    for a, b in zip(
                        sliding_windows(doc_window, 2), sliding_windows(item_window, 2)
                    )
                ) >= math.ceil(11 * 2 / 3):
                    hits.update(range(start, start + 12))
        expected.append(tuple(sorted(hits)))
    benchmark_df = create_small_dataframe(
        spark, [("q", item)], "item_id string, text string"
    )
    leaks = find_leaks(documents(spark, texts), benchmark_df, config)
    assert [
        hits for _, _, hits, _ in sorted(expand_leak_spans(leaks))
    ] == expected and 5 < sum(map(bool, expected)) < 55


def test_query_matches_reference(spark, sample):
    docs = [(doc["doc_id"], doc["text"]) for doc in naive.table(sample, "documents")]
    items = [
        (item["item_id"], item["text"]) for item in naive.table(sample, "benchmark")
    ]
    expected = [
        (
            doc_id,
            n_words,
            len(hits),
            len(ids),
            hashlib.sha256(",".join(sorted(map(str, ids))).encode()).hexdigest(),
            bool(hits),
        )
        for doc_id, n_words, hits, ids in reference_leaks(docs, items)
    ]
    assert sorted(queries.benchmark_leaks(spark, sample).collect()) == sorted(expected)
    assert any(row[-1] for row in expected)
