import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.made_up import EDGE_CASE_TEXTS, random_text, with_conflicting_columns
from tests.support import naive
from visionframe.llm import patterns, queries
from visionframe.llm.packing import assemble_sequences, pack_pieces
from visionframe.llm.tokens import CachingWordEncoder, tokenize_pieces
from visionframe.runtime import create_small_dataframe

FRAGMENTS = [
    "a",
    "It",
    "'s",
    "'",
    " ",
    "  ",
    "\n",
    "\t",
    "\r",
    ".",
    ",",
    "7",
    "é",
    " ",
    "　",
    "\x1c",
    "\x85",
]
FRAGMENTS += [" ", "\U0001f600", "<|endoftext|>", "<", "\0"]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(queries.resolve_tokenizer_path())


@pytest.fixture(scope="module")
def encoder(tokenizer):
    return CachingWordEncoder(tokenizer.to_str())


def encode_text(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def expected_pieces(tokenizer, docs, max_tokens):
    pieces = []
    for doc_id, text in docs:
        ids, start = [*encode_text(tokenizer, text), 0], 0
        for piece in range(-(-len(ids) // max_tokens)):
            length = (len(ids) - start) % max_tokens or max_tokens
            pieces.append(
                (
                    doc_id,
                    piece,
                    start,
                    length,
                    zlib.crc32(np.array(ids[start : start + length], "<u4")),
                )
            )
            start += length
    return Counter(pieces)


def validate_and_count_sequences(rows, max_tokens):
    sequence_lengths = defaultdict(int)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= max_tokens
    return len(sequence_lengths)


def reference_best_fit_count(lengths, capacity):
    free_space = []
    for length in sorted(lengths, reverse=True):
        candidates = [space for space in free_space if space >= length]
        free_space.append(
            (
                free_space.pop(free_space.index(min(candidates)))
                if candidates
                else capacity
            )
            - length
        )
    return len(free_space)


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join),
        min_size=1,
        max_size=5,
    )
)
def test_caching_encoder_matches_tokenizer(tokenizer, encoder, texts):
    encoded = encoder.encode(pa.array(texts))
    assert [np.frombuffer(ids, "<u4").tolist() for ids in encoded] == [
        encode_text(tokenizer, text) for text in texts
    ]


def test_encoder_falls_back_to_full_text_for_other_tokenizers():
    other_tokenizer = Tokenizer.from_file(
        queries.resolve_tokenizer_path().replace(
            queries.TOKENIZER_FILE, "word_bpe_49k.json"
        )
    )
    [ids] = CachingWordEncoder(other_tokenizer.to_str()).encode(
        pa.array(["Rust,  then SCAB."])
    )
    assert np.frombuffer(ids, "<u4").tolist() == encode_text(
        other_tokenizer, "Rust,  then SCAB."
    )


@settings(deadline=None)
@given(st.lists(st.integers(0, 40), min_size=1, max_size=24))
def test_patterns_cover_histogram_exactly(counts):
    histogram = np.array([0, *counts])
    packed_counts = Counter()
    for pattern in patterns.choose_patterns(histogram):
        assert (
            0
            < sum(length * n_pieces for length, n_pieces in pattern.contents)
            <= len(counts)
        )
        for length, n_pieces in pattern.contents:
            packed_counts[length] += n_pieces * pattern.repeats
    assert [
        packed_counts[length] for length in range(len(histogram))
    ] == histogram.tolist()
    best_fit_count = sum(
        pattern.repeats for pattern in patterns.pack_best_fit(histogram.tolist())
    )
    assert best_fit_count == reference_best_fit_count(
        packed_counts.elements(), len(counts)
    )


def test_least_squares_finds_tighter_packing_than_best_fit():
    histogram = np.bincount([4, 3, 3] * 1_000, minlength=11)
    assert patterns.choose_patterns(histogram) == [
        patterns.Pattern(((4, 1), (3, 2)), 1_000)
    ]
    assert (
        sum(pattern.repeats for pattern in patterns.pack_best_fit(histogram.tolist()))
        == 1_167
    )


@pytest.mark.parametrize("max_tokens", [100, 8_192])
def test_skewed_lengths_are_packed_tightly(spark, scattered, max_tokens):
    rng = random.Random(0)
    lengths = [
        rng.randint(1, max_tokens) if i % 3 else max_tokens // 4 for i in range(1_500)
    ] + [max_tokens]
    rows = pack_pieces(
        create_small_dataframe(spark, enumerate(lengths), "id long, length long"),
        max_tokens,
    ).collect()
    assert sorted(row.id for row in rows) == list(range(len(lengths)))
    assert validate_and_count_sequences(
        rows, max_tokens
    ) <= 1.02 * reference_best_fit_count(lengths, max_tokens)


@pytest.mark.parametrize("max_tokens", [2_048, 2_049, 40_000])
def test_short_pieces_are_packed_optimally_at_any_capacity(spark, max_tokens):
    packed = pack_pieces(spark.range(20_000).selectExpr("id", "5 length"), max_tokens)
    assert validate_and_count_sequences(packed.collect(), max_tokens) == -(
        -20_000 // (max_tokens // 5)
    )


@pytest.mark.parametrize("length", [None, 0, 11])
def test_rejects_invalid_lengths(spark, length):
    with pytest.raises(ValueError, match="between 1 and 10"):
        pack_pieces(create_small_dataframe(spark, [(3,), (length,)], "length long"), 10)


def test_edge_case_rows_round_trip(spark, tokenizer):
    docs = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "no id"),
        (7, "twice"),
        (7, "twice"),
        (8, random_text(1, 30_000)),
        (9, " a" * 63),
    ]
    docs_df = with_conflicting_columns(
        create_small_dataframe(spark, docs, "doc_id long, text string"),
        ["length", "piece", "ids"],
    )
    pieces = with_conflicting_columns(
        tokenize_pieces(docs_df, queries.resolve_tokenizer_path(), 64),
        ["offset", "position", "draw"],
    )
    packed = pack_pieces(pieces, 64)
    rows = packed.collect()
    assert Counter(row[:5] for row in rows) == expected_pieces(tokenizer, docs, 64)
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed).collect()
    }
    assert (
        len(sequences) == validate_and_count_sequences(rows, 64)
        and rows[0].position == "clash"
    )
    long_doc_rows = sorted(row for row in rows if row.doc_id == 8)
    ids = [
        token
        for row in long_doc_rows
        for token in sequences[row.sequence_id][row.offset : row.offset + row.length]
    ]
    assert tokenizer.decode(ids[:-1]) == random_text(1, 30_000)


def test_query_matches_reference(spark, sample, tokenizer):
    rows = queries.packed_sequences(spark, sample).collect()
    docs = [(doc["doc_id"], doc["text"]) for doc in naive.table(sample, "documents")]
    assert Counter(row[:5] for row in rows) == expected_pieces(tokenizer, docs, 2048)
    assert (
        validate_and_count_sequences(rows, 2048)
        <= 1.005 * sum(row.length for row in rows) / 2048
    )
