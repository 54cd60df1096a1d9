import re
from collections import Counter, defaultdict

import duckdb

from tests.llm.made_up import EDGE_CASE_TEXTS, random_text, with_conflicting_columns
from tests.support.compare import assert_same_rows, executed_plan
from visionframe.llm import queries
from visionframe.llm.quality import QualityRules, apply_quality_rules
from visionframe.llm.queries_sql import QUALITY_VERDICTS
from visionframe.llm.tables import read_corpus_table
from visionframe.runtime import create_small_dataframe
from visionframe.sources.tables import get_table_path

DOCS_SCHEMA = "doc_id long, text string, source string"


def reference_quality_metrics(docs):
    def normalize_line(line):
        return re.sub("[0-9]+", "0", b" ".join(line.split()).decode().lower())

    lines = {
        doc.doc_id: [
            line for line in (doc.text or "").encode().split(b"\n") if line.split()
        ]
        for doc in docs
    }
    doc_ids_by_line = defaultdict(set)
    host_doc_counts = Counter(doc.source for doc in docs if lines[doc.doc_id])
    for doc in docs:
        for line in lines[doc.doc_id]:
            doc_ids_by_line[doc.source, normalize_line(line)].add(doc.doc_id)
    for doc in docs:
        doc_lines, words = lines[doc.doc_id], (doc.text or "").encode().split()
        ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
        ngram_counts, doc_freqs = Counter(ngrams), [
            len(doc_ids_by_line[doc.source, normalize_line(line)]) for line in doc_lines
        ]
        n_repeat_words = len(
            {
                start + offset
                for start, ngram in enumerate(ngrams)
                if ngram_counts[ngram] > 1
                for offset in range(5)
            }
        )
        removed_lengths = [
            len(line.split())
            for line, n in zip(doc_lines, doc_freqs)
            if n > 50 or n >= 5 and n > 0.1 * host_doc_counts[doc.source]
        ]
        base_failed = len(words) < 10 or 100 * n_repeat_words > 20 * len(words)
        too_short_after_cleanup = bool(removed_lengths) and len(words) - sum(
            removed_lengths
        ) < max(10, 0.3 * len(words))
        text_stats = (
            len(words),
            len(b"".join(words).decode()),
            sum(map((doc.text or "").count, "#*$%&|<>")),
        )
        filter_results = (
            base_failed,
            not base_failed and not too_short_after_cleanup,
            len(removed_lengths),
            sum(removed_lengths),
            too_short_after_cleanup,
        )
        yield doc.doc_id, *text_stats, len(doc_lines) - len(
            set(doc_lines)
        ), n_repeat_words, *filter_results


def assert_query_matches_sql_and_reference(spark, sf_dir):
    result = queries.quality_verdicts(spark, sf_dir)
    assert sorted(result.collect()) == sorted(
        reference_quality_metrics(
            read_corpus_table(spark, sf_dir, "documents").collect()
        )
    )
    with duckdb.connect() as connection:
        connection.register(
            "documents", read_corpus_table(spark, sf_dir, "documents").toArrow()
        )
        assert_same_rows(result, connection.sql(QUALITY_VERDICTS).to_arrow_table())
    assert "Python" not in executed_plan(result)


def test_quality_signals_match_hand_computed_values(spark):
    text = "a b c d e f\n\n# x\U0001f600\na b c d e f\n\na b c d <y>"
    [row] = apply_quality_rules(
        create_small_dataframe(spark, [(1, text, "s")], DOCS_SCHEMA)
    ).collect()
    assert (
        row.n_words,
        row.word_chars,
        row.n_symbols,
        row.n_dup_lines,
        row.n_repeat_words,
    ) == (19, 22, 3, 1, 12)
    assert row.base_failed and not row.kept and row.clean_text == text


def test_boilerplate_is_counted_by_distinct_documents_per_host(spark, scattered):
    def make_page(
        doc_id,
        host,
        num_words,
        footer="Page {} of our  shop, with all rights reserved by us",
    ):
        return (
            doc_id,
            f"{random_text(doc_id, num_words)}\n\n{footer.format(doc_id)}",
            host,
        )

    rows = [make_page(i, "shop", 40) for i in range(3)] + [
        make_page(3, "shop", 9),
        make_page(4, "other", 40),
    ]
    rows += [
        make_page(i, None, 40, "MENU" if i % 2 else " menu") for i in range(10, 14)
    ]
    rows += [make_page(20, "blog", 40, "once\n" * 5)] * 5
    docs = with_conflicting_columns(
        create_small_dataframe(spark, rows, DOCS_SCHEMA),
        ["line", "words", "host", "n_words", "kept", "_boilerplate"],
    )
    results = sorted(
        apply_quality_rules(docs, rules=QualityRules(max_line_documents=3)).collect()
    )
    assert [row.n_removed_words for row in results] == [11] * 4 + [0] + [1] * 4 + [
        0
    ] * 5
    assert [row.doc_id for row in results if not row.kept] == [3] and results[
        0
    ].line == "clash"
    assert (
        results[0].clean_text == random_text(0, 40) + "\n"
        and results[4].clean_text == results[4].text
    )


def test_handles_document_with_many_lines(spark):
    long_text = random_text(0, 300_000).replace(" ", "\n")
    rows = [
        (0, f"the menu\n{long_text}\nthe menu", "s"),
        *((i, "the menu", "s") for i in range(1, 6)),
    ]
    result = (
        apply_quality_rules(create_small_dataframe(spark, rows, DOCS_SCHEMA))
        .orderBy("doc_id")
        .first()
    )
    assert (
        result.n_words,
        result.n_removed_lines,
        result.kept,
        result.clean_text == long_text,
    ) == (300_004, 2, True, True)


def test_query_handles_edge_case_rows(spark, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        "la " * 6,
        random_text(0, 100_000, vocabulary=12),
        *(random_text(i, 60, vocabulary=3) for i in range(20)),
    ]
    texts += [f"{random_text(i, i)}\nshared line" for i in range(70)]
    rows = [(i, text, "hot" if i % 8 else None) for i, text in enumerate(texts)]
    create_small_dataframe(spark, rows, DOCS_SCHEMA).write.parquet(
        get_table_path(str(tmp_path), "documents")
    )
    assert_query_matches_sql_and_reference(spark, str(tmp_path))


def test_query_matches_sql_and_reference(spark, sample):
    assert_query_matches_sql_and_reference(spark, sample)
