"""Pairwise vocabulary distances between the sources of each language, and the most distinctive terms per source.

A *group* is a (language, source) pair. It assigns each term in the language a smoothed, integer-scaled frequency, its
*share*. All terms absent from the group get the same share, the *floor*. The distance between two groups is the L1
distance between their shares. Evaluating every term for every pair is O(terms x sources^2), so the sum is decomposed:

1. a baseline that assumes every term is absent from both groups, which needs only the floors;
2. an adjustment for each group's terms, assuming the other group lacks them, which needs only a histogram of shares;
3. a correction for the terms present in both groups.

For step 3, each term is encoded as a sparse row of its nonzero counts in source order, and the rows are inserted into
frequent-pattern trees (FP-trees). A correction is computed once per node-ancestor pair and covers all terms on that
path. Counts are stored as shares, so counts that are equal after smoothing also share a node. All arithmetic is exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from string import ascii_lowercase

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from visionframe.llm.buffers import factorize_pairs, iter_chunks, sum_by_group
from visionframe.llm.pattern_tree import PatternTree
from visionframe.llm.text import array_sum
from visionframe.llm.words import alphabet, split_words
from visionframe.operators.keys import salted_join
from visionframe.runtime import materialize, ship_package, get_target_partitions

GROUP = ["lang", "source"]

_TERM_ALPHABET = alphabet(ascii_lowercase)
_TEXT_CHUNK_BYTES = 8 << 20
_ROW_BYTES_PER_TREE = 8 << 20
# Length of the entry prefix used as the partition key. Shorter prefixes are few and frequent, which would cause skew.
_PARTITION_DEPTH = 8


@dataclass(frozen=True)
class TermShares:
    """Smoothed term frequencies, as returned by :func:`term_shares`.

    ``groups`` holds the ``floor`` for each ``lang`` and ``source``, and the language's ``vocabulary`` size.
    ``shares`` has one row per group and ``term`` present in it, with its group-level ``share`` and its ``lang_share``.
    """

    groups: DataFrame
    shares: DataFrame

    def source_distances(self) -> DataFrame:
        """Return each group's ``distance`` to every ``other`` source in its language, with a descending ``rank``.

        Ties are broken by the other source's UTF-8 bytes. All distances are 0 for a language with no terms.
        """
        first = F.least("source", "other").alias("first")
        second = F.greatest("source", "other").alias("second")
        partial_distances = self._as_if_disjoint().union(self._corrections())
        pairs = partial_distances.groupBy("lang", first, second).agg(
            F.sum("distance").alias("distance")
        )
        directions = (("first", "second"), ("second", "first"))
        directed_pairs = F.array(
            *(
                F.struct(F.col(src).alias("source"), F.col(dst).alias("other"))
                for src, dst in directions
            )
        )
        return _rank_within_group(
            pairs.select("lang", F.inline(directed_pairs), "distance"),
            "distance",
            "other",
        )

    def typical_terms(self, top_n: int = 50) -> DataFrame:
        """Return each group's ``top_n`` terms by ``excess`` (group share minus language share), with their ``rank``.

        Only terms present in the group with a positive excess are included. Ties are broken by the term's UTF-8 bytes.
        """
        terms = self.shares.select(
            *GROUP, "term", (F.col("share") - F.col("lang_share")).alias("excess")
        )
        return _rank_within_group(
            terms.filter(F.col("excess") > 0), "excess", "term"
        ).filter(F.col("rank") <= top_n)

    def _as_if_disjoint(self) -> DataFrame:
        """Compute steps 1 and 2, which assume disjoint vocabularies, with one row per ordered pair of sources.

        A group's shares sum to roughly the scale, so its histogram has at most about sqrt(2 x scale) buckets.
        """
        buckets = self.shares.groupBy(*GROUP, "share").count()
        histograms = buckets.groupBy(*GROUP).agg(
            F.collect_list(F.struct("share", "count")).alias("histogram")
        )
        left_df = self.groups.join(histograms, GROUP, "left").repartition(
            get_target_partitions(buckets.sparkSession), *GROUP
        )
        right_df = self.groups.select(
            "lang", F.col("source").alias("other"), F.col("floor").alias("other_floor")
        )
        pairs = salted_join(left_df, right_df, ["lang"], "inner", ["source"]).filter(
            F.col("source") != F.col("other")
        )

        floor_diff = F.abs(F.col("floor") - F.col("other_floor"))
        baseline = F.when(
            F.col("source") < F.col("other"), F.col("vocabulary") * floor_diff
        ).otherwise(0)
        deltas = F.transform(
            "histogram",
            lambda b: b["count"] * (F.abs(b.share - F.col("other_floor")) - floor_diff),
        )
        return pairs.select(
            *GROUP,
            "other",
            (baseline + F.coalesce(array_sum(deltas), F.lit(0))).alias("distance"),
        )

    def _corrections(self) -> DataFrame:
        """Compute step 3. Rows are partitioned by prefix and sorted, so common paths merge in trees of bounded size."""
        entries = F.sort_array(
            F.collect_list(F.struct("source", "share", "floor"))
        ).alias("entries")
        shared_terms = (
            self.shares.groupBy("lang", "term")
            .agg(entries)
            .filter(F.size("entries") > 1)
        )
        paths = shared_terms.groupBy("lang", "entries").count()
        partitioned = paths.repartition(
            get_target_partitions(paths.sparkSession),
            "lang",
            F.slice("entries", 1, _PARTITION_DEPTH),
        )
        schema = "lang string, source string, other string, distance long"
        return partitioned.sortWithinPartitions("lang", "entries").mapInArrow(
            _tree_corrections, schema
        )


def term_shares(
    docs: DataFrame, min_documents: int = 30, smoothing: int = 5, scale: int = 10**9
) -> TermShares:
    """Count the terms in ``docs`` (``text``, ``lang``, ``source``) and convert the counts to shares of ``scale``.

    A term is a run of ASCII letters and non-ASCII characters, with A-Z lowercased. A language's vocabulary consists of
    the V terms that appear in at least ``min_documents`` of its documents. Given N occurrences of vocabulary terms in a
    group or language, a term seen ``count`` times has share 1 + floor(scale x (count + smoothing) / (N + smoothing x V)).

    A null text, language or source is treated as an empty string, and groups with no terms are retained. Each row is a
    document, including duplicates. A very long text is processed in full by a single task. Other columns are ignored,
    and empty input yields empty output. Counts are pre-aggregated before any shuffle, so large sources and frequent
    terms do not cause skew.
    """

    def smoothed_share(count: Column, total_col: str) -> Column:
        smoothed_total = F.greatest(
            F.col(total_col) + smoothing * F.col("vocabulary"), F.lit(1)
        )
        return 1 + F.call_function(
            "div", (count + smoothing).cast("decimal(19)") * scale, smoothed_total
        )

    ship_package(docs.sparkSession)
    texts = docs.select(
        *(F.coalesce(name, F.lit("")).alias(name) for name in (*GROUP, "text"))
    )
    term_counts = materialize(_count_frequent_terms(texts, min_documents))
    totals = term_counts.groupBy(*GROUP).agg(F.sum("count").alias("total"))
    lang_stats = term_counts.groupBy("lang").agg(
        F.sum("count").alias("lang_total"), F.count_if("is_first").alias("vocabulary")
    )
    group_stats = (
        texts.select(*GROUP)
        .distinct()
        .join(totals, GROUP, "left")
        .join(lang_stats, "lang", "left")
        .fillna(0)
    )
    groups = materialize(
        group_stats.withColumn("floor", smoothed_share(F.lit(0), "total"))
    )
    share_cols = {
        "share": smoothed_share(F.col("count"), "total"),
        "lang_share": smoothed_share(F.col("lang_count"), "lang_total"),
    }
    shares = salted_join(term_counts, groups, GROUP, "inner", ["term"]).withColumns(
        share_cols
    )
    return TermShares(
        groups.drop("total", "lang_total"),
        materialize(shares.select(*GROUP, "term", *share_cols, "floor")),
    )


def _count_frequent_terms(texts: DataFrame, min_documents: int) -> DataFrame:
    """Return each frequent term's per-group ``count`` and ``lang_count``. ``is_first`` flags one row per language and term."""
    partial_counts = texts.mapInArrow(
        _count_terms,
        "lang string, source string, term binary, count long, documents long",
    )
    sums = (F.sum(name).alias(name) for name in ("count", "documents"))
    counts = partial_counts.groupBy(
        *GROUP, F.col("term").cast("string").alias("term")
    ).agg(*sums)
    term_window = Window.partitionBy("lang", "term")
    lang_cols = {
        "lang_count": F.sum("count").over(term_window),
        "documents": F.sum("documents").over(term_window),
        "is_first": F.col("source") == F.min("source").over(term_window),
    }
    return (
        counts.withColumns(lang_cols)
        .filter(F.col("documents") >= min_documents)
        .drop("documents")
    )


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches, _TEXT_CHUNK_BYTES):
        words = split_words(chunk["text"], _TERM_ALPHABET)
        if not (vocab_size := len(words.vocabulary)):
            continue
        doc_term_keys = (
            np.arange(chunk.num_rows).repeat(words.counts) * vocab_size + words.numbers
        )
        unique_keys, counts = np.unique(doc_term_keys, return_counts=True)
        row_idx, term_ids = np.divmod(unique_keys, vocab_size)
        unique_idx, group_term_ids = factorize_pairs(
            factorize_pairs(chunk["lang"], chunk["source"])[1][row_idx], term_ids
        )
        group_cols = {name: chunk[name].take(row_idx[unique_idx]) for name in GROUP}
        sums = {
            "count": sum_by_group(group_term_ids, counts),
            "documents": np.bincount(group_term_ids),
        }
        yield pa.record_batch(
            {**group_cols, "term": words.vocabulary.take(term_ids[unique_idx]), **sums}
        )


def _tree_corrections(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches, _ROW_BYTES_PER_TREE):
        entries = chunk["entries"].flatten()
        lengths = chunk["entries"].value_lengths().to_numpy()
        langs = chunk["lang"].take(np.arange(chunk.num_rows).repeat(lengths))
        sources = entries.field("source")
        share = entries.field("share").to_numpy()
        floor = entries.field("floor").to_numpy()
        group_ids = factorize_pairs(langs, sources)[1]
        tree = PatternTree.of(
            factorize_pairs(group_ids, share)[1], lengths, chunk["count"].to_numpy()
        )
        for a, b, num_terms in tree.generations():
            disjoint_distance = (
                abs(share[a] - floor[b])
                + abs(floor[a] - share[b])
                - abs(floor[a] - floor[b])
            )
            unique_idx, pair_ids = factorize_pairs(group_ids[a], group_ids[b])
            key_cols = (
                langs.take(a[unique_idx]),
                sources.take(a[unique_idx]),
                sources.take(b[unique_idx]),
            )
            corrections = sum_by_group(
                pair_ids, num_terms * (abs(share[a] - share[b]) - disjoint_distance)
            )
            yield pa.record_batch(
                [*key_cols, corrections], [*GROUP, "other", "distance"]
            )


def _rank_within_group(df: DataFrame, value_col: str, tiebreak_col: str) -> DataFrame:
    return df.withColumn(
        "rank",
        F.row_number().over(
            Window.partitionBy(*GROUP).orderBy(F.desc(value_col), tiebreak_col)
        ),
    )
