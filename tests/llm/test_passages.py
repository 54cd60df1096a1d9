import random
import re
from collections import Counter

import pytest

from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    with_conflicting_columns,
)
from tests.support import naive
from tests.support.compare import executed_plan
from visionframe.llm import queries
from visionframe.llm.passages import remove_repeated_passages
from visionframe.runtime import session_setting, create_small_dataframe


def reference_passages(docs, min_words):
    words = {
        doc_id: list(re.finditer(r"[^\x20\x09-\x0D]+", text or ""))
        for doc_id, text in docs
    }
    ngrams = {
        doc_id: [
            tuple(word[0] for word in doc_words[i : i + min_words])
            for i in range(len(doc_words) - min_words + 1)
        ]
        for doc_id, doc_words in words.items()
    }
    counts = Counter(ngram for doc_ngrams in ngrams.values() for ngram in doc_ngrams)
    seen = set()
    rows = []
    for doc_id, text in sorted(docs):
        repeated, removed = set(), set()
        for start, ngram in enumerate(ngrams[doc_id]):
            repeated.update(
                range(start, start + min_words) if counts[ngram] > 1 else ()
            )
            removed.update(range(start, start + min_words) if ngram in seen else ())
            seen.add(ngram)
        starts = [
            words[doc_id][i].start() for i in sorted(removed) if i - 1 not in removed
        ]
        ends = [words[doc_id][i].end() for i in sorted(removed) if i + 1 not in removed]
        spans = list(zip(starts, ends, strict=True))
        for start, end in reversed(spans):
            text = text[:start] + text[end:]
        rows.append(
            (doc_id, len(words[doc_id]), len(repeated), len(removed), spans, text)
        )
    return rows


@pytest.mark.parametrize(
    ("min_words", "seed_words", "batch_rows"),
    [(12, 2, 10_000), (12, 3, 7), (10, 10, 50)],
)
def test_finds_all_repeated_passages_among_near_matches(
    spark, scattered, min_words, seed_words, batch_rows
):
    texts = [
        random_text(seed, random.Random(seed).randrange(80), vocabulary=2)
        for seed in range(30)
    ]
    with session_setting(
        spark, "spark.sql.execution.arrow.maxRecordsPerBatch", batch_rows
    ):
        rows = remove_repeated_passages(
            documents(spark, texts), min_words, seed_words
        ).collect()
    assert sorted(rows) == reference_passages(list(enumerate(texts)), min_words)
    assert (
        0
        < sum(row.n_removed_words for row in rows)
        < sum(row.n_repeated_words for row in rows)
    )


def test_keeps_only_first_occurrence_of_repeated_passage(spark):
    passage = random_text(-1, 50)
    short_passage = random_text(-2, 49)
    texts = [
        f"{random_text(i + 5, 30)} a{i} {passage} b{i}\n{short_passage} c{i}"
        for i in range(300)
    ]
    result = remove_repeated_passages(documents(spark, texts))
    rows = sorted(result.collect())
    assert [row.text for row in rows] == [
        texts[0],
        *(text.replace(passage, "") for text in texts[1:]),
    ]
    assert {row.n_repeated_words for row in rows} == {
        50
    } and "ReusedExchange" in executed_plan(result)


def test_handles_edge_case_rows(spark):
    long_text = random_text(1, 60_000)
    docs = [
        *enumerate(EDGE_CASE_TEXTS),
        (10, long_text),
        (11, "\U0001f600 " + long_text.replace(" ", "\t\n")),
        (12, "la " * 500),
    ]
    docs_df = create_small_dataframe(
        spark,
        [*docs, (10, long_text), (3, "other"), (None, long_text)],
        "doc_id long, text string",
    )
    rows = remove_repeated_passages(
        with_conflicting_columns(docs_df, ["place", "copy", "matches", "n_words"])
    ).collect()
    assert sorted(rows) == reference_passages(docs, 50)


def test_query_matches_reference(spark, sample):
    docs = [(doc["doc_id"], doc["text"]) for doc in naive.table(sample, "documents")]
    assert sorted(
        queries.repeated_passages(spark, sample).collect()
    ) == reference_passages(docs, 50)
