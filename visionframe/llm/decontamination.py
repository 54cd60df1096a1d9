"""Detect benchmark contamination with a prefix-filtered set similarity join (Chaudhuri et al., 2006; Xiao et al., 2008).

Each *window* of a benchmark item is a set of shingles with their offsets. A document span that contains t of those m
shingles must contain at least one of any m - t + 1 of them. Shingles are therefore sorted by ascending corpus
frequency, and only that prefix is joined to the documents. Candidates must then pass a length filter (the document is
at least as long as the window) and a positional filter (the window, aligned on the shared shingle, fits inside the
document). The remaining candidates are verified word by word, so hash collisions cannot cause false positives.

The corpus is scanned once and its text is not shuffled. A size-bounded Bloom filter of the items' shingles reduces
each document to its candidate shingles and the words around them.
"""

from __future__ import annotations

from collections.abc import Collection, Iterator
from dataclasses import dataclass
from fractions import Fraction
from string import ascii_lowercase, digits

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from visionframe.functions.vectors import ceil_div
from visionframe.llm.buffers import iter_chunks, list_array
from visionframe.llm.text import DOCUMENT_KEY, array_sum, document_key, text_or_empty
from visionframe.llm.words import TokenizedTexts, alphabet, split_words
from visionframe.operators.bloom import BloomFilter, probe_bloom_filter
from visionframe.operators.keys import salted_join
from visionframe.operators.ordering import preceding_rows_window
from visionframe.runtime import materialize, ship_package

_WORD_ALPHABET = alphabet(ascii_lowercase + digits)
_TEXT_CHUNK_BYTES = 4 << 20
_FILTER_BITS_PER_SHINGLE = 128
# Any large odd number works; this one is 2^64 divided by the golden ratio.
_HASH_BASE = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class MatchConfig:
    """Matching criteria for contamination.

    A window is ``window_words`` consecutive words of an item, or the whole item if it is shorter. It matches a document
    span of the same length that contains at least the ``containment`` fraction of its shingles at the same offsets. A
    value of 1 requires an exact match; lower values also match copies with substituted words.
    """

    window_words: int = 10
    shingle_words: int = 5
    containment: Fraction = Fraction(1)

    def __post_init__(self) -> None:
        if not (
            1 <= self.shingle_words <= self.window_words and 0 < self.containment <= 1
        ):
            raise ValueError(
                "Shingles must fit in a window, and the containment must be above 0 and at most 1."
            )

    @property
    def last_offset(self) -> int:
        """Offset of the last shingle in a full window."""
        return self.window_words - self.shingle_words

    def shingles_in(self, window: Column) -> Column:
        """Return the number of shingles in a window. A window shorter than a shingle counts as a single shingle."""
        return F.greatest(F.size(window) - self.shingle_words + 1, F.lit(1))

    def shingles_needed(self, window: Column) -> Column:
        return ceil_div(
            self.shingles_in(window) * self.containment.numerator,
            self.containment.denominator,
        )


def find_leaks(
    docs: DataFrame, items: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return one row per row of ``docs`` (``doc_id``, ``text``) with its matches in ``items`` (``item_id``, ``text``).

    The output has ``doc_id``, ``n_words``, the word ``spans`` (``start``, exclusive ``end``) covered by matching
    windows, the matched word count ``n_hit``, and the sorted ``item_ids`` of those windows. Words are runs of ASCII
    letters, digits and non-ASCII characters, with A-Z lower-cased.

    Null and empty texts have no words. Duplicate documents produce duplicate rows, and a null ``doc_id`` is preserved.
    Item ids are deduplicated; an item with a null id contributes to ``spans`` but not to ``item_ids``. Very long
    documents and items are searched in full, in linear time. Other columns are ignored. Empty ``docs`` produces empty
    output, and empty ``items`` leaves every document without matches.
    """
    return _compute_leaks(docs, items, config).select(
        f"{DOCUMENT_KEY}.doc_id", "n_words", "n_hit", "spans", "item_ids"
    )


def drop_contaminated(
    docs: DataFrame,
    items: DataFrame,
    config: MatchConfig = MatchConfig(),
    max_hit_ratio: float = 0.0,
) -> DataFrame:
    """Drop documents in which :func:`find_leaks` matches more than ``max_hit_ratio`` of the words. Keeps all columns."""
    contaminated_df = _compute_leaks(docs, items, config).filter(
        F.col("n_hit") > max_hit_ratio * F.col("n_words")
    )
    keyed_df = docs.select(document_key(), F.struct("*").alias("row"))
    return keyed_df.join(
        contaminated_df.select(DOCUMENT_KEY).distinct(), DOCUMENT_KEY, "left_anti"
    ).select("row.*")


def _compute_leaks(docs: DataFrame, items: DataFrame, config: MatchConfig) -> DataFrame:
    ship_package(docs.sparkSession)
    windows = materialize(_build_windows(items, config))
    scanned_docs = materialize(
        _scan_documents(docs, windows, config).withColumn(
            "row", F.monotonically_increasing_id()
        )
    )
    occurrences = materialize(
        _find_occurrences(
            scanned_docs, _select_prefix_shingles(windows, scanned_docs, config), config
        )
    )

    window_items = windows.select("window", "item_id").distinct()
    matched_items = salted_join(
        occurrences.select("row", "window").distinct(),
        window_items,
        ["window"],
        "inner",
        ["row"],
    )
    item_ids = matched_items.groupBy("row").agg(
        F.sort_array(F.collect_set("item_id")).alias("item_ids")
    )
    joined_df = scanned_docs.select("row", DOCUMENT_KEY, "n_words").join(
        _merge_spans(occurrences).join(item_ids, "row"), "row", "left"
    )
    filled_df = joined_df.withColumns(
        {name: F.coalesce(name, F.array()) for name in ("spans", "item_ids")}
    )
    return filled_df.withColumn(
        "n_hit",
        array_sum(F.transform("spans", lambda span: span["end"] - span["start"])),
    )


def _build_windows(items: DataFrame, config: MatchConfig) -> DataFrame:
    """Return one row per sliding window, with its ``item_id``, its words (``window``) and its hashed ``shingles``."""

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches, _TEXT_CHUNK_BYTES):
            words = split_words(chunk["text"], _WORD_ALPHABET)
            widths = words.counts.clip(1, config.shingle_words)
            hashes = dict(_shingle_hashes(words, set(widths.tolist())))
            shingle_ranges = zip(
                words.firsts, words.counts - widths + 1, widths.tolist(), strict=False
            )
            shingles = [
                hashes[width][start : start + count].view(np.int64)
                for start, count, width in shingle_ranges
            ]
            word_lists = list_array(words.vocabulary.take(words.numbers), words.firsts)
            columns = [
                chunk["item_id"],
                word_lists,
                pa.array(shingles, pa.list_(pa.int64())),
            ]
            yield pa.record_batch(columns, ["item_id", "words", "shingles"])

    texts = items.select("item_id", text_or_empty().alias("text"))
    schema = f"item_id {dict(texts.dtypes)['item_id']}, words array<binary>, shingles array<long>"
    tokenized_df = texts.mapInArrow(tokenize_batches, schema).withColumn(
        "words", F.col("words").cast("array<string>")
    )
    starts = F.sequence(
        F.lit(1), F.greatest(F.size("words") - config.window_words + 1, F.lit(1))
    )
    return (
        tokenized_df.filter(F.size("words") > 0)
        .withColumn("start", F.explode(starts))
        .select(
            "item_id",
            F.slice("words", "start", config.window_words).alias("window"),
            F.slice("shingles", "start", config.last_offset + 1).alias("shingles"),
        )
    )


def _scan_documents(
    docs: DataFrame, windows: DataFrame, config: MatchConfig
) -> DataFrame:
    """Return each document's ``n_words``, its Bloom filter ``hits`` and an ``excerpt`` of the words around them.

    A hit holds the ``shingle`` hash, its position in the document (``place``) and its ``index`` in the excerpt.
    """
    width = F.least(F.size("window"), F.lit(config.shingle_words))
    shingles = windows.select(
        width.alias("width"), F.explode("shingles").alias("shingle")
    ).distinct()
    counts_by_width = dict(shingles.groupBy("width").count().collect())
    bloom_filter = BloomFilter.of(
        shingles.select("shingle"),
        sum(counts_by_width.values()),
        _FILTER_BITS_PER_SHINGLE,
    )
    broadcast_bits = docs.sparkSession.sparkContext.broadcast(bloom_filter.to_array())

    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches, _TEXT_CHUNK_BYTES):
            words = split_words(chunk["text"], _WORD_ALPHABET)
            hit_columns = _build_hits_and_excerpts(
                words,
                *_probe_filter(words, broadcast_bits.value, counts_by_width),
                config,
            )
            yield pa.record_batch(
                {
                    DOCUMENT_KEY: chunk[DOCUMENT_KEY],
                    "n_words": words.counts,
                    **hit_columns,
                }
            )

    texts = docs.select(document_key(), text_or_empty().alias("text"))
    scan_schema = "n_words long, hits array<struct<shingle: long, place: long, index: long>>, excerpt array<binary>"
    return texts.mapInArrow(
        scan_batches, f"{texts.drop('text').schema.toDDL()}, {scan_schema}"
    )


def _select_prefix_shingles(
    windows: DataFrame, scanned_docs: DataFrame, config: MatchConfig
) -> DataFrame:
    """Select the rarest shingles of each distinct ``window``, with their ``offset``. Any match contains one of them.

    Shingles absent from the corpus are dropped, which prunes nearly all windows that have not leaked.
    """
    frequencies = (
        scanned_docs.select(F.explode("hits.shingle").alias("shingle"))
        .groupBy("shingle")
        .count()
    )
    window_shingles = (
        windows.drop("item_id")
        .distinct()
        .select("window", F.posexplode("shingles").alias("offset", "shingle"))
    )
    shingle_counts = salted_join(
        window_shingles, frequencies, ["shingle"], "left", ["window"]
    )
    rarity_rank = F.row_number().over(
        Window.partitionBy("window").orderBy(F.asc_nulls_first("count"), "offset")
    )
    prefix_length = (
        config.shingles_in(F.col("window"))
        - config.shingles_needed(F.col("window"))
        + 1
    )
    prefix_shingles = shingle_counts.withColumn("rarity", rarity_rank).filter(
        F.col("rarity") <= prefix_length
    )
    return prefix_shingles.dropna(subset="count").select("shingle", "window", "offset")


def _find_occurrences(
    scanned_docs: DataFrame, prefixes: DataFrame, config: MatchConfig
) -> DataFrame:
    """Return the ``start`` and ``end`` of every verified ``window`` occurrence, once per matching prefix shingle."""
    left_context_size = F.least("place", F.lit(config.last_offset)).cast("int")
    context = F.slice(
        "excerpt",
        F.col("index").cast("int") - left_context_size + 1,
        left_context_size + config.window_words,
    )
    hits = scanned_docs.select("row", "n_words", "excerpt", F.inline("hits")).select(
        "row",
        "n_words",
        "shingle",
        "place",
        left_context_size.alias("lead"),
        context.cast("array<string>").alias("around"),
    )
    candidates = salted_join(hits, prefixes, ["shingle"], "inner", ["row", "place"])

    window = F.col("window")
    start = F.col("place") - F.col("offset")
    end = start + F.size(window)
    is_long_enough = F.col("n_words") >= F.size(window)
    is_in_bounds = (start >= 0) & (end <= F.col("n_words"))
    candidate_words = F.slice(
        "around",
        F.greatest(F.col("lead") - F.col("offset"), F.lit(0)) + 1,
        F.size(window),
    )

    def shingle_matches(position: Column) -> Column:
        return F.slice(candidate_words, position, config.shingle_words) == F.slice(
            window, position, config.shingle_words
        )

    overlap = F.size(
        F.filter(F.sequence(F.lit(1), config.shingles_in(window)), shingle_matches)
    )
    verified_df = candidates.filter(
        is_long_enough & is_in_bounds & (overlap >= config.shingles_needed(window))
    )
    return verified_df.select("row", "window", start.alias("start"), end.alias("end"))


def _merge_spans(occurrences: DataFrame) -> DataFrame:
    """Merge each row's overlapping or adjacent occurrences into spans."""
    window_spec = Window.partitionBy("row").orderBy("start", "end")
    prev_max_end = F.max("end").over(preceding_rows_window(["row"], ["start", "end"]))
    flagged_df = occurrences.withColumn(
        "opens", F.coalesce(F.col("start") > prev_max_end, F.lit(True))
    )
    numbered_df = flagged_df.withColumn("number", F.count_if("opens").over(window_spec))
    spans = numbered_df.groupBy("row", "number").agg(
        F.min("start").alias("start"), F.max("end").alias("end")
    )
    return spans.groupBy("row").agg(
        F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans")
    )


def _shingle_hashes(
    words: TokenizedTexts, widths: Collection[int]
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each width with the polynomial hash of the shingle at every position, ignoring text boundaries."""
    word_hashes = np.fromiter(
        map(xxh3_64_intdigest, words.vocabulary.to_numpy(False)), np.uint64
    )[words.numbers]
    hashes = np.zeros_like(word_hashes)
    for width in range(1, max(widths, default=0) + 1):
        last_word_hashes = word_hashes[width - 1 :]
        hashes = hashes[: len(last_word_hashes)] * _HASH_BASE + last_word_hashes
        if width in widths:
            yield width, hashes


def _probe_filter(
    words: TokenizedTexts, bits: np.ndarray, widths: Collection[int]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted positions and the hashes of shingles that pass the Bloom filter and lie within one text."""
    hits = [np.empty((2, 0), np.int64)]
    for width, hashes in _shingle_hashes(words, widths):
        positions = probe_bloom_filter(bits, hashes)
        positions = positions[
            positions + width
            <= words.firsts[np.searchsorted(words.firsts, positions, side="right")]
        ]
        hits.append(np.stack([positions, hashes[positions].view(np.int64)]))
    positions, shingles = np.hstack(hits)
    order = np.argsort(positions, kind="stable")
    return positions[order], shingles[order]


def _build_hits_and_excerpts(
    words: TokenizedTexts,
    positions: np.ndarray,
    shingles: np.ndarray,
    config: MatchConfig,
) -> dict[str, pa.Array]:
    """Return each text's hits and an excerpt of all words that a window containing one of those hits could cover."""
    text_indices = np.searchsorted(words.firsts, positions, side="right") - 1
    starts = np.maximum(positions - config.last_offset, words.firsts[text_indices])
    ends = np.minimum(positions + config.window_words, words.firsts[text_indices + 1])
    # Starts and ends are non-decreasing, so each hit only adds the words past the previous hit's end.
    new_word_counts = ends - np.maximum(starts, np.append(0, ends)[:-1])
    excerpt_positions = np.arange(new_word_counts.sum()) + (
        ends - new_word_counts.cumsum()
    ).repeat(new_word_counts)
    excerpt_offsets = np.searchsorted(excerpt_positions, words.firsts)
    fields = (
        shingles,
        positions - words.firsts[text_indices],
        np.searchsorted(excerpt_positions, positions) - excerpt_offsets[text_indices],
    )
    hits = pa.StructArray.from_arrays(fields, ["shingle", "place", "index"])
    return {
        "hits": list_array(hits, np.searchsorted(positions, words.firsts)),
        "excerpt": list_array(
            words.vocabulary.take(words.numbers[excerpt_positions]), excerpt_offsets
        ),
    }
