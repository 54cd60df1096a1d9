"""Shared column expressions for document text."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from visionframe.functions.vectors import floor_div

# A word is a run of characters other than ASCII whitespace, consistent with ``bytes.split``.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

DOCUMENT_KEY = "_document"

_BLOCK_CHARS = 1024


def text_or_empty() -> Column:
    return F.coalesce(F.col("text"), F.lit(""))


def extract_words(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def word_count(text: Column) -> Column:
    return F.size(extract_words(text)).cast("long")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Inside a lambda, Spark would re-evaluate it per element."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def array_sum(values: Column, data_type: str = "long") -> Column:
    return F.aggregate(values, F.lit(0).cast(data_type), lambda acc, x: acc + x)


def extract_substrings(text: Column, spans: Column) -> Column:
    """Extract the substring for each span, given as zero-based code point offsets ``start`` and ``end`` (exclusive).

    Spark locates a code point by scanning from the start of the string, so the text is first split into short blocks.
    """

    def extract_span(blocks: Column, span: Column) -> Column:
        first, last = (
            floor_div(span[field], _BLOCK_CHARS).cast("int")
            for field in ("start", "end")
        )
        block_text = F.array_join(
            F.transform(F.sequence(first, last), lambda index: F.get(blocks, index)), ""
        )
        offset = span["start"] % _BLOCK_CHARS
        length = span["end"] - span["start"]
        return F.substring(block_text, offset.cast("int") + 1, length.cast("int"))

    text_blocks = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{_BLOCK_CHARS}}}+"), 0)
    return let(
        text_blocks,
        lambda blocks: F.transform(spans, lambda span: extract_span(blocks, span)),
    )


def document_key() -> Column:
    """Build a composite join key from ``doc_id`` and a text hash, so null or duplicate IDs are still distinguished.

    Select it before a generator such as ``explode``. In the same projection, the text is rehashed for every output row.
    """
    return F.struct("doc_id", F.xxhash64("text").alias("text_hash")).alias(DOCUMENT_KEY)


def join_document_results(docs: DataFrame, results: DataFrame) -> DataFrame:
    """Left join ``results``, which must have at most one row per :func:`document_key`, onto ``docs``.

    Result columns replace existing columns with the same name and are null for unmatched documents.
    """
    keyed_docs = docs.drop(*results.columns).select("*", document_key())
    return keyed_docs.join(results, DOCUMENT_KEY, "left").drop(DOCUMENT_KEY)
