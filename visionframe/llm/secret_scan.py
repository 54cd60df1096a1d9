"""Detect and redact credentials with regex patterns and randomness tests, using only native Spark expressions."""

from __future__ import annotations

import math
from string import ascii_letters, digits

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from visionframe.llm.randomness import ENCODINGS, with_randomness_tests
from visionframe.llm.text import (
    DOCUMENT_KEY,
    document_key,
    let,
    extract_substrings,
    text_or_empty,
    join_document_results,
)
from visionframe.operators.ordering import preceding_rows_window
from visionframe.runtime import materialize

PATTERNS = {
    "assign": r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    "access": r"AKIA[A-Z0-9]{12,}",
    "hex": r"[0-9a-f]{32,}",
}
# Span kinds in tie-breaking order.
KINDS = (*PATTERNS, "random")
MIN_ASSIGNED_CHARS = 8

# Characters are listed explicitly: Java regex uses a lookup table for single characters but checks ranges one by one.
_ALPHANUMERIC = ascii_letters + digits
_TOKEN_CHARS = _ALPHANUMERIC + "+/_-"
_MIN_ACCESS_CHARS = 16
_MIN_TESTED_CHARS = 3
_MAX_BITS_PER_CHAR = max(math.log2(len(encoding.alphabet)) for encoding in ENCODINGS)

# Possible minimum p-values for classifying a candidate as random. Ordinary text is assumed never to reach the first.
P_VALUE_THRESHOLDS = (0.05, 0.02, 0.01, 0.005, 0.002, 0.001, 0.0005)

_SPANS_SCHEMA = "array<struct<start: long, end: long, kind: string>>"


def with_secrets(
    docs: DataFrame, false_discovery_rate: float = 0.1, min_bits: int = 80
) -> DataFrame:
    """Add or replace ``secrets``, an array of (``start``, ``end``, ``kind``) spans in ``text`` sorted by start and kind.

    Offsets are zero-based code point positions, and ends are exclusive. Only spans of different kinds can overlap.

    - ``assign``: a password, token or key assigned a value of 8 or more characters; the span covers name and value
    - ``access``: a cloud access key id
    - ``hex``: 32 or more lowercase hex digits
    - ``random``: a string that can encode ``min_bits`` and passes the tests in :mod:`visionframe.llm.randomness`, at a
      threshold that keeps the estimated fraction of false positives among detections within ``false_discovery_rate``

    That rate is measured over distinct strings, not spans. A false positive is flagged at every occurrence, so in source
    code, where identifiers repeat, a much larger fraction of the ``random`` spans can be harmless.

    Candidates are maximal runs of three or more characters in each of three alphabets: alphanumeric, alphanumeric with
    ``+/``, and alphanumeric with ``-_``. A key inside a path or identifier is therefore also tested on its own, unless
    it is concatenated to a word without a separator. Overlapping candidates that pass are merged into one span.

    Null and empty texts have no spans. Rows with the same ``doc_id`` (which may be null) and ``text`` get the same
    spans. Very long texts are scanned in full, in linear time. Other columns are unchanged. Empty input returns an
    empty DataFrame.
    """
    is_candidate = F.col("kind") == "random"
    min_length = max(math.ceil(min_bits / _MAX_BITS_PER_CHAR), _MIN_TESTED_CHARS)
    scored = with_randomness_tests(
        _find_matches(docs, min_length).withColumn(
            "token", F.when(is_candidate, F.col("token"))
        )
    )
    stratum = F.struct(
        "encoding", F.floor(2 * F.log2(F.length("token"))).alias("length_band")
    ).alias("stratum")
    p_random = F.when(F.col("bits") >= min_bits, F.col("p_random")).alias("p_random")
    token_id = F.xxhash64("token").alias("id")
    matches = materialize(
        _drop_covered_candidates(
            scored.select(
                DOCUMENT_KEY, "kind", "start", "end", stratum, p_random, token_id
            )
        )
    )

    # Small enough to broadcast: one row per encoding and length band, with at most 62 bands.
    thresholds = F.broadcast(_compute_fdr_thresholds(matches, false_discovery_rate))
    spans = _merge_overlapping_spans(
        matches.join(thresholds, "stratum", "left").filter(
            ~is_candidate | (F.col("p_random") >= F.col("mark"))
        )
    )
    kind_order = F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind")).alias(
        "order"
    )
    sorted_spans = F.sort_array(
        F.collect_list(F.struct("start", kind_order, "end", "kind"))
    )
    secrets = spans.groupBy(DOCUMENT_KEY).agg(
        F.transform(sorted_spans, lambda s: s.dropFields("order")).alias("secrets")
    )
    return join_document_results(docs, secrets).withColumn(
        "secrets", F.coalesce("secrets", F.array().cast(_SPANS_SCHEMA))
    )


def redact_secrets(
    docs: DataFrame, placeholder: str = "[REDACTED]", **scan_options: float
) -> DataFrame:
    """Replace each span of ``text`` detected by :func:`with_secrets` with ``placeholder``.

    Overlapping spans share one placeholder. Texts without secrets, including nulls, are unchanged. Any existing
    ``secrets`` column is dropped.
    """
    # With starts and ends sorted independently, a gap between secrets exists iff the n-th end precedes the next start.
    gap_starts = F.array_prepend(F.sort_array("secrets.end"), F.lit(0).cast("long"))
    gap_ends = F.array_append("secrets.start", F.length("text").cast("long"))
    gaps = F.zip_with(
        gap_starts,
        gap_ends,
        lambda start, end: F.struct(start.alias("start"), end.alias("end")),
    )
    valid_gaps = F.filter(gaps, lambda span: span["start"] <= span["end"])
    redacted = F.array_join(extract_substrings(F.col("text"), valid_gaps), placeholder)
    text = F.when(F.size("secrets") > 0, redacted).otherwise(F.col("text"))
    return with_secrets(docs, **scan_options).withColumn("text", text).drop("secrets")


def _build_candidate_patterns(min_length: int) -> list[str]:
    """Build regexes for maximal runs of base62 and of both base64 variants.

    Each base64 pattern requires one of its own special characters, so no two patterns produce the same match.
    """

    def build_pattern(special_chars: str) -> str:
        char_class = f"[{_ALPHANUMERIC}{special_chars}]"
        lookahead = f"(?=[{_ALPHANUMERIC}]*+[{special_chars}])" if special_chars else ""
        return f"(?<!{char_class}){lookahead}{char_class}{{{min_length},}}"

    return [build_pattern(special_chars) for special_chars in ("", "+/", "_-")]


def _build_prefilter_pattern(min_length: int) -> str:
    """Build a regex that matches any text that could contain a secret.

    Every span contains an assigned value, or a run of token characters as long as an access key id or a candidate.
    """
    token_run = f"[{_TOKEN_CHARS}]{{{min(min_length, _MIN_ACCESS_CHARS)}}}"
    return rf"""[^{_TOKEN_CHARS}](?:{token_run}|(?<=[:=])\x20*+["']?[.={_TOKEN_CHARS}]{{{MIN_ASSIGNED_CHARS}}})"""


def _find_matches(docs: DataFrame, min_length: int) -> DataFrame:
    """Return the ``kind``, ``token``, ``start`` and ``end`` of each leftmost, non-overlapping match of each pattern.

    Matches of kind ``random`` are only candidates for the randomness tests and have at least ``min_length`` characters.

    Spark does not expose match offsets, so they are computed as a running sum of match and gap lengths. A single
    prefilter pass drops texts that cannot contain a secret, so most texts skip the per-pattern scans.
    """
    text = text_or_empty()

    def extract_matches(pattern_id: int, kind: str, pattern: str) -> Column:
        pattern_fields = F.lit(pattern_id).alias("search"), F.lit(kind).alias("kind")

        def build_structs(tokens: Column, gaps: Column) -> Column:
            def to_struct(token: Column, index: Column) -> Column:
                offset_delta = (F.length(gaps[index]) + F.length(token)).alias("step")
                return F.struct(
                    *pattern_fields,
                    index.alias("number"),
                    token.alias("token"),
                    offset_delta,
                )

            return F.transform(tokens, to_struct)

        def with_gaps(tokens: Column) -> Column:
            return let(
                F.when(F.size(tokens) > 0, F.split(text, pattern)),
                lambda gaps: build_structs(tokens, gaps),
            )

        return let(F.regexp_extract_all(text, F.lit(pattern), 0), with_gaps)

    patterns = [
        *PATTERNS.items(),
        *(("random", pattern) for pattern in _build_candidate_patterns(min_length)),
    ]
    all_matches = F.concat(
        *(
            extract_matches(pattern_id, *entry)
            for pattern_id, entry in enumerate(patterns)
        )
    )
    prefiltered_df = docs.filter(
        F.concat(F.lit(" "), text).rlike(_build_prefilter_pattern(min_length))
    )
    matches_df = prefiltered_df.select(document_key(), "text").select(
        DOCUMENT_KEY, F.inline(all_matches)
    )
    end_offset = F.sum("step").over(
        Window.partitionBy(DOCUMENT_KEY, "search").orderBy("number")
    )
    offsets_df = (
        matches_df.repartition(DOCUMENT_KEY).distinct().withColumn("end", end_offset)
    )
    has_value = (
        F.length(F.regexp_extract("token", PATTERNS["assign"], 2)) >= MIN_ASSIGNED_CHARS
    )
    return offsets_df.withColumn("start", F.col("end") - F.length("token")).filter(
        (F.col("kind") != "assign") | has_value
    )


def _drop_covered_candidates(matches: DataFrame) -> DataFrame:
    """Drop candidates contained in a longer candidate that passes every threshold.

    They cannot extend a span, so they must not count as discoveries in the false discovery rate estimate.
    """
    preceding_rows = preceding_rows_window(
        [DOCUMENT_KEY, "kind"], ["start", F.desc("end")]
    )
    max_end = F.max(
        F.when(F.col("p_random") >= P_VALUE_THRESHOLDS[0], F.col("end"))
    ).over(preceding_rows)
    return (
        matches.withColumn("reach", F.coalesce(max_end, F.lit(0)))
        .filter(F.col("end") > F.col("reach"))
        .drop("reach")
    )


def _merge_overlapping_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping spans of the same kind within each document."""
    group_cols = [DOCUMENT_KEY, "kind"]
    order_cols = ["start", "end"]
    max_end = F.coalesce(
        F.max("end").over(preceding_rows_window(group_cols, order_cols)), F.lit(0)
    )
    starts_df = spans.repartition(DOCUMENT_KEY).withColumn(
        "opening", F.when(F.col("start") >= max_end, F.col("start"))
    )
    filled_df = starts_df.withColumn(
        "start",
        F.max("opening").over(Window.partitionBy(*group_cols).orderBy(*order_cols)),
    )
    return filled_df.groupBy(*group_cols, "start").agg(F.max("end").alias("end"))


def _compute_fdr_thresholds(
    matches: DataFrame, false_discovery_rate: float
) -> DataFrame:
    """Return the lowest p-value threshold (``mark``) per stratum that meets the target false discovery rate.

    The tests have little power on short strings, so candidates are stratified by encoding and length band. Random
    strings have uniform p-values, so their number is estimated from the count above the first threshold (Storey, 2002).
    Any excess over that estimate at a lower threshold is attributed to ordinary text. Strings are deduplicated before
    counting.
    """
    p_random = F.col("p_random")
    candidates = (
        matches.filter(p_random >= P_VALUE_THRESHOLDS[-1])
        .select("stratum", "id", p_random)
        .distinct()
    )
    est_num_random = (F.count_if(p_random >= P_VALUE_THRESHOLDS[0]) + 1) / (
        1 - P_VALUE_THRESHOLDS[0]
    )
    valid_thresholds = [
        F.when(
            est_num_random * (1 - threshold)
            >= (1 - false_discovery_rate) * F.count_if(p_random >= threshold),
            threshold,
        )
        for threshold in P_VALUE_THRESHOLDS
    ]
    return candidates.groupBy("stratum").agg(F.least(*valid_thresholds).alias("mark"))
