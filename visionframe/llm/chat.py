"""Format conversations for training and parse them back, using only native Spark expressions.

Consecutive turns with the same role are merged into one message::

    <|im_start|>user
    first text<|im_sep|>second text<|im_end|>

Every special token begins with ``<|``. Roles and texts are escaped by adding one backslash wherever ``<`` and ``|`` are
separated by zero or more backslashes. This prevents special token injection and is fully reversible.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from visionframe.functions.vectors import ceil_div, floor_div
from visionframe.llm.text import let, extract_substrings, text_or_empty
from visionframe.operators.keys import MAX_BROADCAST_BYTES, salted_join
from visionframe.operators.ordering import number_rows
from visionframe.runtime import materialize

START = "<|im_start|>"
SEPARATOR = "<|im_sep|>"
END = "<|im_end|>\n"
ROLE_NEWLINE_TOKEN = "<|newline|>"

_SPANS_TYPE = "array<struct<start: int, end: int>>"


def format_chats(
    turns: DataFrame,
    trained_role: str = "assistant",
    turns_per_part: int = 1024,
    part_bytes: int = 16 << 20,
) -> DataFrame:
    """Format rows of ``conv_id``, ``turn``, ``role`` and ``text`` as chat training text.

    Returns ``conv_id``, ``part``, ``n_parts``, the ``formatted`` text and its ``loss_spans``: the ``start`` and ``end``
    offsets, in code points, of each ``trained_role`` text. A conversation is a single part, numbered 0, unless it has
    more than ``turns_per_part`` turns, in which case it is split so that no task has to hold all of it. Concatenating
    the parts in order gives the same text regardless of the split points. ``continued_role`` is the message's role if
    a part starts mid-message, and null otherwise. Conversations with very long texts get fewer turns per part, so that
    no part exceeds ``part_bytes`` of roles and texts; a single turn is never split.

    Turns are ordered by ``turn``, nulls last, with ties broken by role and text. Duplicate rows are kept. A null role
    or text is treated as empty, and rows with a null ``conv_id`` form one conversation. Other columns are ignored.
    Empty input produces empty output.
    """
    turn = F.struct(
        F.col("turn").isNull().alias("is_unnumbered"),
        "turn",
        F.coalesce("role", F.lit("")).alias("role"),
        text_or_empty().alias("text"),
    )
    keyed_df = turns.select(
        F.struct("conv_id").alias("conversation"), turn.alias("turn")
    )
    assigned_df = _assign_parts(keyed_df, turns_per_part, part_bytes)
    shift, role = F.col("shift"), F.col("turn.role")
    grouped_df = assigned_df.groupBy("conversation", "part", "n_parts").agg(
        F.sort_array(F.collect_list(F.when(shift == 0, F.col("turn")))).alias("turns"),
        F.first(F.when(shift == 1, role), ignorenulls=True).alias("role_before"),
        F.first(F.when(shift == -1, role), ignorenulls=True).alias("role_after"),
    )
    boundary_cols = {
        "continued_role": F.when(
            F.col("role_before") == F.element_at("turns", 1)["role"],
            F.col("role_before"),
        ),
        "goes_on": F.col("role_after").eqNullSafe(F.element_at("turns", -1)["role"]),
    }
    starts_mid_message = F.col("continued_role").isNotNull()
    ends_mid_message = F.col("goes_on")
    segments = let(
        let(F.col("turns"), _merge_turns),
        lambda messages: _build_segments(
            messages, trained_role, starts_mid_message, ends_mid_message
        ),
    )
    parts_df = grouped_df.withColumns(boundary_cols).withColumn("pieces", segments)
    formatted = F.array_join(
        F.transform("pieces", lambda s: F.concat(s["before"], s["text"], s["after"])),
        "",
    )
    loss_spans = _loss_spans(F.col("pieces")).alias("loss_spans")
    return parts_df.select(
        "conversation.conv_id",
        "part",
        "n_parts",
        formatted.alias("formatted"),
        loss_spans,
        "continued_role",
    )


def parse_turns(formatted: Column, continued_role: Column | None = None) -> Column:
    """Parse formatted text back into the original ``role`` and ``text`` of each turn.

    Raises an error if a part starts mid-message and its ``continued_role`` is missing.
    """
    missing_role_error = F.raise_error(
        "A part that begins inside a message needs its continued_role."
    )
    role = (
        missing_role_error
        if continued_role is None
        else F.coalesce(continued_role, missing_role_error)
    )
    with_header = F.concat(
        _format_header(role), F.substr(formatted, F.lit(len(SEPARATOR) + 1))
    )
    normalized = F.when(formatted.startswith(SEPARATOR), with_header).otherwise(
        formatted
    )

    def parse_message(message: Column) -> Column:
        header = F.substring_index(message, "\n", 1)
        role = unescape(
            F.replace(
                F.substr(header, F.lit(len(START) + 1)),
                F.lit(ROLE_NEWLINE_TOKEN),
                F.lit("\n"),
            )
        )
        texts = F.split(F.substr(message, F.length(header) + 2), re.escape(SEPARATOR))
        return F.transform(
            texts,
            lambda text: F.struct(role.alias("role"), unescape(text).alias("text")),
        )

    return F.flatten(
        F.transform(
            F.array_remove(F.split(normalized, re.escape(END)), ""), parse_message
        )
    )


def extract_masked_texts(formatted: Column, loss_spans: Column) -> Column:
    """Return the unescaped texts covered by ``loss_spans``."""
    return F.transform(extract_substrings(formatted, loss_spans), unescape)


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*+)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*+)\|", "<$1|")


def _assign_parts(df: DataFrame, turns_per_part: int, part_bytes: int) -> DataFrame:
    """Add ``part`` and ``n_parts``. Sizes are aggregated without shuffling text; only long conversations are ranked.

    A turn at a part boundary is copied to the adjacent part. ``shift`` is -1 or 1 for these copies and 0 otherwise.
    """
    single_part_cols = {
        "part": F.lit(0).cast("long"),
        "n_parts": F.lit(1).cast("long"),
        "shift": F.lit(0),
    }
    max_turn_bytes = F.greatest(
        F.max(F.octet_length("turn.role") + F.octet_length("turn.text")), F.lit(1)
    )
    max_turns = F.greatest(
        F.least(F.floor(part_bytes / max_turn_bytes), F.lit(turns_per_part)), F.lit(1)
    )
    stats_df = df.groupBy("conversation").agg(
        F.count("*").alias("count"), max_turns.alias("size")
    )
    part_size = F.col("size")
    long_conversations = materialize(stats_df.filter(F.col("count") > part_size))
    if not (num_long := long_conversations.count()):
        return df.withColumns(single_part_cols)
    if num_long * 64 <= MAX_BROADCAST_BYTES:
        joined_df = df.join(F.broadcast(long_conversations), "conversation", "left")
    else:
        joined_df = salted_join(
            df, long_conversations, ["conversation"], "left", ["turn"]
        )
    # Duplicate rows are interchangeable, so any unique id works as a tiebreaker.
    long_turns = materialize(
        joined_df.filter(F.col("count").isNotNull()).withColumn(
            "copy", F.monotonically_increasing_id()
        )
    )
    part_cols = {
        "part": floor_div(F.col("position"), part_size),
        "n_parts": ceil_div(F.col("count"), part_size),
    }
    ranked_df = number_rows(long_turns, ["turn", "copy"], ["conversation"]).withColumns(
        part_cols
    )
    nearby_positions = F.sequence(
        F.greatest(F.col("position") - 1, F.lit(0)),
        F.least(F.col("position") + 1, F.col("count") - 1),
    )
    shifts = F.array_distinct(
        F.transform(
            nearby_positions,
            lambda position: floor_div(position, part_size) - F.col("part"),
        )
    )
    exploded_df = ranked_df.withColumn("shift", F.explode(shifts)).withColumn(
        "part", F.col("part") + F.col("shift")
    )
    single_part_df = (
        joined_df.filter(F.col("count").isNull())
        .drop("count", "size")
        .withColumns(single_part_cols)
    )
    return single_part_df.union(exploded_df.select(*single_part_df.columns))


def _merge_turns(turns: Column) -> Column:
    """Merge consecutive sorted turns with the same role into messages, each with a ``role`` and its ``texts``.

    Spark copies the accumulator at every step of ``aggregate``, so it holds only the start index of each message.
    """

    def collect_starts(starts: Column, index: Column) -> Column:
        is_same_role = turns[index]["role"] == F.get(turns, index - 1)["role"]
        return F.when(is_same_role, starts).otherwise(F.array_append(starts, index))

    def build_message(start: Column, end: Column) -> Column:
        texts = F.transform(
            F.sequence(start, F.coalesce(end, F.size(turns)) - 1),
            lambda index: turns[index]["text"],
        )
        return F.struct(turns[start]["role"].alias("role"), texts.alias("texts"))

    def finish(starts: Column) -> Column:
        return F.transform(
            starts, lambda start, i: build_message(start, F.get(starts, i + 1))
        )

    return F.aggregate(
        F.sequence(F.lit(0), F.size(turns) - 1),
        F.array().cast("array<int>"),
        collect_starts,
        finish,
    )


def _format_header(role: Column) -> Column:
    return F.concat(
        F.lit(START),
        F.replace(escape(role), F.lit("\n"), F.lit(ROLE_NEWLINE_TOKEN)),
        F.lit("\n"),
    )


def _build_segments(
    messages: Column,
    trained_role: str,
    starts_mid_message: Column,
    ends_mid_message: Column,
) -> Column:
    """Build one segment per turn: the escaped ``text``, the markup ``before`` and ``after`` it, and ``is_trained``.

    The first message gets no header if ``starts_mid_message``, and the last gets no end token if ``ends_mid_message``.
    """

    def build_message_segments(message: Column, message_index: Column) -> Column:
        needs_header = (message_index > 0) | ~starts_mid_message
        needs_end = (message_index < F.size(messages) - 1) | ~ends_mid_message

        def build_segment(text: Column, text_index: Column) -> Column:
            return F.struct(
                F.when(
                    needs_header & (text_index == 0), _format_header(message["role"])
                )
                .otherwise(SEPARATOR)
                .alias("before"),
                escape(text).alias("text"),
                F.when(needs_end & (text_index == F.size(message["texts"]) - 1), END)
                .otherwise("")
                .alias("after"),
                (message["role"] == trained_role).alias("is_trained"),
            )

        return F.transform(message["texts"], build_segment)

    return F.flatten(F.transform(messages, build_message_segments))


def _loss_spans(segments: Column) -> Column:
    def accumulate_spans(acc: Column, segment: Column) -> Column:
        start = acc["at"] + F.length(segment["before"])
        end = start + F.length(segment["text"])
        appended_spans = F.array_append(
            acc["spans"], F.struct(start.alias("start"), end.alias("end"))
        )
        spans = F.when(segment["is_trained"], appended_spans).otherwise(acc["spans"])
        return F.struct(
            (end + F.length(segment["after"])).alias("at"), spans.alias("spans")
        )

    initial = F.struct(F.lit(0).alias("at"), F.array().cast(_SPANS_TYPE).alias("spans"))
    return F.aggregate(segments, initial, accumulate_spans, lambda acc: acc["spans"])
