"""Quality filtering based on per-document signals and per-host boilerplate lines, using only Spark expressions."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from visionframe.llm.text import (
    DOCUMENT_KEY,
    WORD_PATTERN,
    array_sum,
    document_key,
    let,
    text_or_empty,
    join_document_results,
    extract_words,
)
from visionframe.operators.keys import salted_join
from visionframe.runtime import materialize

SYMBOL_PATTERN = "[#*$%&|<>]"


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for detecting boilerplate lines and rejecting documents.

    A line is boilerplate for a host if it appears in more than ``max_line_documents`` of the host's documents. On a
    small host, appearing in more than ``max_line_share`` of them is enough, provided that is at least
    ``min_line_documents`` documents.

    A document fails the base rules if it has fewer than ``min_words`` words, or if more than ``max_repeat_percent`` of
    its words are in repeated n-grams of ``repeat_window`` words. It is marked ``depleted`` if boilerplate removal
    leaves fewer than ``min_words`` words, or less than ``min_left_share`` of the original word count.
    """

    max_line_documents: int = 50
    max_line_share: float = 0.1
    min_line_documents: int = 5
    min_words: int = 10
    repeat_window: int = 5
    max_repeat_percent: int = 20
    min_left_share: float = 0.3


def apply_quality_rules(
    docs: DataFrame, host: str = "source", rules: QualityRules = QualityRules()
) -> DataFrame:
    """Evaluate the quality rules for each row (``doc_id``, ``text`` and the ``host`` column) and remove boilerplate.

    Adds the following columns, overwriting any with the same name:

    - ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` (non-blank lines that duplicate an earlier line) and
      ``n_repeat_words``, all computed on the original text, and the ``base_failed`` flag
    - ``n_removed_lines``, ``n_removed_words``, ``clean_text`` and the ``depleted`` flag
    - ``kept``: neither failed nor depleted

    Lines are normalized for comparison by lowercasing, collapsing whitespace and replacing every number with 0; blank
    lines are kept. Null text is treated as empty and fails. Null hosts are grouped as a single host. Rows with the same
    ``doc_id`` (which may be null) and ``text`` count as one document and get the same result. Very long texts are
    evaluated whole. Empty input returns an empty result.
    """
    signals = docs.withColumn(
        "_signals", _signals(text_or_empty(), rules.repeat_window)
    )
    flattened = (
        signals.drop(*signals.schema["_signals"].dataType.names)
        .select("*", "_signals.*")
        .drop("_signals")
    )
    with_boilerplate = join_document_results(flattened, _boilerplate(docs, host, rules))

    boilerplate = F.col("_boilerplate")
    n_words = F.col("n_words")
    n_removed = F.coalesce(array_sum(boilerplate["words"]), F.lit(0))
    n_remaining = n_words - n_removed
    base_failed = (n_words < rules.min_words) | (
        100 * F.col("n_repeat_words") > rules.max_repeat_percent * n_words
    )
    depleted = (n_removed > 0) & (
        (n_remaining < rules.min_words) | (n_remaining < rules.min_left_share * n_words)
    )
    result_columns = {
        "base_failed": base_failed,
        "n_removed_lines": F.coalesce(F.array_size(boilerplate), F.lit(0)).cast("long"),
        "n_removed_words": n_removed,
        "clean_text": F.when(boilerplate.isNull(), F.col("text")).otherwise(
            _remove_lines(boilerplate["number"])
        ),
        "depleted": depleted,
        "kept": ~base_failed & ~depleted,
    }
    return with_boilerplate.withColumns(result_columns).drop("_boilerplate")


def _boilerplate(docs: DataFrame, host: str, rules: QualityRules) -> DataFrame:
    """Return ``_boilerplate`` for each affected document: each line's zero-based ``number`` and ``words`` count."""
    line_columns = F.posexplode(F.split("text", "\n")).alias("number", "line")
    exploded = docs.select(
        document_key(), F.xxhash64(host).alias("host"), "text"
    ).select(DOCUMENT_KEY, "host", line_columns)
    normalized = F.regexp_replace(F.lower(F.array_join("line", " ")), "[0-9]+", "0")
    hashed = exploded.withColumn("line", extract_words(F.col("line")))
    hashed = hashed.withColumns(
        {"line": F.xxhash64("host", normalized), "words": F.size("line")}
    )
    lines = materialize(hashed).filter(F.col("words") > 0)

    doc_count = F.count_distinct(F.xxhash64(DOCUMENT_KEY))
    host_counts = lines.groupBy("host").agg(doc_count.alias("host_documents"))
    line_counts = lines.groupBy("host", "line").agg(doc_count.alias("documents"))
    line_counts = materialize(
        line_counts.filter(
            F.col("documents")
            >= min(rules.min_line_documents, rules.max_line_documents + 1)
        )
    )
    threshold = F.least(
        F.lit(rules.max_line_documents), rules.max_line_share * F.col("host_documents")
    )
    frequent = salted_join(
        line_counts, host_counts, ["host"], "inner", ["line"]
    ).filter(F.col("documents") > threshold)

    boilerplate = salted_join(
        lines.drop("host"),
        frequent.select("line"),
        ["line"],
        "left_semi",
        [DOCUMENT_KEY],
    )
    return boilerplate.groupBy(DOCUMENT_KEY).agg(
        F.collect_set(F.struct("number", "words")).alias("_boilerplate")
    )


def _remove_lines(line_numbers: Column) -> Column:
    def join_remaining(lines: Column) -> Column:
        remaining = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), line_numbers
        )
        return F.array_join(F.transform(remaining, lambda i: lines[i]), "\n")

    return let(F.split("text", "\n"), join_remaining)


def _signals(text: Column, ngram_size: int) -> Column:
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))

    def compute_signals(words: Column) -> Column:
        signals = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": F.regexp_count(text, F.lit(SYMBOL_PATTERN)),
            "n_dup_lines": let(
                lines, lambda arr: F.size(arr) - F.size(F.array_distinct(arr))
            ),
            "n_repeat_words": F.when(
                F.size(words) > ngram_size, _count_repeated_words(words, ngram_size)
            ).otherwise(0),
        }
        return F.struct(
            *(signal.cast("long").alias(name) for name, signal in signals.items())
        )

    return let(extract_words(text), compute_signals)


def _count_repeated_words(words: Column, ngram_size: int) -> Column:
    """Count the words covered by n-grams that occur more than once. Sorting n-gram hashes keeps long texts cheap."""

    def find_repeated_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            return ngram["hash"].isin(
                F.get(sorted_ngrams, i - 1)["hash"], F.get(sorted_ngrams, i + 1)["hash"]
            )

        return F.sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered(starts: Column) -> Column:
        return array_sum(
            F.transform(
                starts,
                lambda start, i: F.least(
                    F.get(starts, i + 1) - start, F.lit(ngram_size)
                ),
            )
        )

    def count_from_hashes(hashes: Column) -> Column:
        ngrams = F.transform(
            hashes,
            lambda value, start: F.struct(value.alias("hash"), start.alias("start")),
        )
        has_duplicates = F.size(F.array_distinct(hashes)) < F.size(hashes)
        return F.when(
            has_duplicates,
            let(let(F.sort_array(ngrams), find_repeated_starts), count_covered),
        ).otherwise(0)

    starts = F.sequence(F.lit(0), F.size(words) - ngram_size)
    return let(
        F.transform(
            starts,
            lambda start: F.xxhash64(*(words[start + i] for i in range(ngram_size))),
        ),
        count_from_hashes,
    )
