import random
import re
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.made_up import EDGE_CASE_TEXTS, random_text, with_conflicting_columns
from tests.support import naive
from visionframe.llm import queries
from visionframe.llm.divergence import term_shares
from visionframe.llm.pattern_tree import PatternTree
from visionframe.llm.words import alphabet, split_words
from visionframe.runtime import create_small_dataframe

DOCS_SCHEMA = "text string, lang string, source string"


def extract_terms(text):
    return re.findall(
        r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def reference_divergence(docs, min_documents, top_k, scale=10**9):
    """Compute pairwise source distances and top terms from dense per-group shares of every vocabulary term."""
    counts = defaultdict(lambda: defaultdict(Counter))
    doc_freqs = defaultdict(Counter)
    rows = []
    for text, lang, source in docs:
        counts[lang or ""][source or ""].update(extract_terms(text))
        doc_freqs[lang or ""].update(set(extract_terms(text)))

    def smoothed_shares(term_counts, vocab):
        total = sum(term_counts[term] for term in vocab) + 5 * len(vocab)
        return {term: 1 + scale * (term_counts[term] + 5) // total for term in vocab}

    for lang, sources in counts.items():
        vocab = [
            term
            for term, doc_freq in doc_freqs[lang].items()
            if doc_freq >= min_documents
        ]
        q, ps = smoothed_shares(sum(sources.values(), Counter()), vocab), {
            s: smoothed_shares(term_counts, vocab) for s, term_counts in sources.items()
        }
        for source, p in ps.items():
            distances = {
                other: sum(abs(p[t] - ps[other][t]) for t in vocab)
                for other in ps
                if other != source
            }
            term_scores = {
                t: p[t] - q[t] for t in vocab if sources[source][t] and p[t] > q[t]
            }
            for part, values, limit in (
                ("pair", distances, None),
                ("term", term_scores, top_k),
            ):
                ranked = sorted(
                    values.items(), key=lambda entry: (-entry[1], entry[0].encode())
                )[:limit]
                rows += [
                    (lang, source, part, *entry, rank)
                    for rank, entry in enumerate(ranked, 1)
                ]
    return sorted(rows)


def collect_audit_rows(docs_df, top_k, **kwargs):
    shares = term_shares(docs_df, **kwargs)
    parts = {"pair": shares.source_distances(), "term": shares.typical_terms(top_k)}
    return sorted(
        (*row[:2], part, *row[2:]) for part, df in parts.items() for row in df.collect()
    )


@settings(deadline=None)
@given(st.lists(st.text("aZ@[`{ 9\0É\U0001f600", max_size=8), max_size=6))
def test_split_words_matches_regex_tokenization(texts):
    words = split_words(
        pa.array(["skipped", *texts])[1:], alphabet("abcdefghijklmnopqrstuvwxyz")
    )
    assert [
        word.decode() for word in words.vocabulary.take(words.numbers).to_pylist()
    ] == extract_terms(" ".join(texts))
    assert words.counts.tolist() == [len(extract_terms(text)) for text in texts]


@settings(deadline=None)
@given(
    st.lists(
        st.tuples(st.sets(st.integers(0, 5)).map(sorted), st.integers(1, 9)),
        max_size=12,
    )
)
def test_pattern_tree_has_one_node_per_prefix_and_preserves_pair_counts(rows):
    items = np.array([item for row, _ in rows for item in row], int)
    tree = PatternTree.of(
        items,
        np.array([len(row) for row, _ in rows], int),
        np.array([n for _, n in rows], int),
    )
    assert len(tree.parents) == len(
        {tuple(row[: end + 1]) for row, _ in rows for end in range(len(row))}
    )
    pair_counts = Counter()
    for nodes, ancestors, weights in tree.generations():
        for first, second, weight in zip(
            items[ancestors], items[nodes], weights, strict=True
        ):
            pair_counts[first, second] += weight
    assert pair_counts == Counter(
        pair for row, count in rows for pair in list(combinations(row, 2)) * count
    )


def test_handles_skewed_sources_and_ties_at_coarse_scale(spark, scattered):
    rng = random.Random(0)
    sources = ["hot" if i % 3 == 0 else f"s{rng.randrange(9)}" for i in range(150)]
    docs = [
        (random_text(i, rng.randrange(30), 25 * len(source)), "ab"[i % 2], source)
        for i, source in enumerate(sources)
    ]
    actual = collect_audit_rows(
        create_small_dataframe(spark, docs, DOCS_SCHEMA).repartition(4),
        5,
        min_documents=3,
        scale=300,
    )
    assert actual == reference_divergence(docs, 3, 5, scale=300)


def test_handles_edge_case_rows_at_large_scale_without_long_overflow(spark):
    docs = [
        (text, lang, source)
        for text in EDGE_CASE_TEXTS
        for lang in (None, "")
        for source in (None, "a")
    ]
    docs += [
        (random_text(1, 200_000, 50), "", "long"),
        (random_text(2, 300, 50), None, "～"),
        (None, "", "\U0001f600"),
    ]
    docs += [("～ \U0001f600 tie", "ties", source) for source in "aa"] + [
        ("tie", "ties", "b"),
        ("", "ties", "c"),
    ]
    docs += [
        ("once", "no terms", "a"),
        ("1 2 3", "no terms", "b"),
        ("alone", "one source", "a"),
    ] + docs[-1:]
    docs_df = with_conflicting_columns(
        create_small_dataframe(spark, docs, DOCS_SCHEMA),
        ["term", "count", "share", "floor", "other", "rank"],
    )
    actual = collect_audit_rows(docs_df, 50, min_documents=2, scale=10**16)
    assert actual == reference_divergence(docs, 2, 50, scale=10**16)
    assert ("no terms", "a", "pair", "b", 0, 1) in actual


def test_query_matches_reference(spark, sample):
    docs = [
        (doc["text"], doc["lang"], doc["source"])
        for doc in naive.table(sample, "documents")
    ]
    result = queries.source_divergence(spark, sample)
    assert result.dtypes[3:] == [
        ("item", "string"),
        ("value", "bigint"),
        ("rank", "int"),
    ]
    assert sorted(result.collect()) == reference_divergence(docs, 30, 50)
