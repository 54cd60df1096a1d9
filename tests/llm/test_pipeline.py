from collections import Counter

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.made_up import EDGE_CASE_TEXTS, random_text, with_conflicting_columns
from tests.support import naive
from visionframe.llm import queries
from visionframe.llm.mixing import plan_curriculum
from visionframe.llm.tables import DOCUMENT_COLUMNS, SCHEMAS, read_corpus_table
from visionframe.runtime import create_small_dataframe
from visionframe.sources.tables import write_and_read

QUERIES = [
    queries.source_mix,
    queries.packed_sequences,
    queries.document_languages,
    queries.toxicity_scores,
    queries.repeated_passages,
    queries.secret_spans,
    queries.nearest_neighbours,
    queries.near_duplicates,
    queries.quality_verdicts,
    queries.source_divergence,
    queries.benchmark_leaks,
    queries.vector_codes,
    corpus_pipeline.run,
]
EDGE_CASE_ROWS = [
    (i, text, None, None, None) for i, text in enumerate(EDGE_CASE_TEXTS)
] + [(None, "no id", "en", None, 5)]
EDGE_CASE_ROWS += [(9, random_text(0, 50_000), "en", None, 0)] * 2


def test_each_stage_transforms_its_input(spark, sample, tmp_path):
    pieces = corpus_pipeline.run(spark, sample, str(tmp_path)).collect()
    stage_dfs = [
        spark.read.parquet(f"{tmp_path}/{name}")
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert {tuple(df.columns) for df in stage_dfs} == {DOCUMENT_COLUMNS}
    non_toxic, deduped, redacted, mixed = (df.collect() for df in stage_dfs)

    label_counts = Counter(
        row["toxic"]
        for row in naive.table(sample, "labels")
        if row["doc_id"] in {d.doc_id for d in non_toxic}
    )
    assert label_counts[0] >= 345 and label_counts[1] <= 10
    assert set(deduped) < set(non_toxic) and len({doc.text for doc in deduped}) == len(
        deduped
    ) == len(redacted)
    assert any('token = "' in doc.text for doc in deduped) and not any(
        'token = "' in doc.text for doc in redacted
    )
    full_texts = {doc.doc_id: doc.text for doc in redacted}
    truncated = set(mixed) - set(redacted)
    assert set(mixed) - truncated < set(redacted) and max(Counter(mixed).values()) > 1
    assert all(
        full_texts[doc.doc_id].startswith(doc.text) for doc in truncated
    ) and len({doc.source for doc in truncated}) == len(truncated)
    assert Counter(piece.doc_id for piece in pieces if piece.piece == 0) == Counter(
        doc.doc_id for doc in mixed
    )


def test_packing_preserves_curriculum_order_with_little_padding(
    spark, large_sample, tmp_path
):
    docs = read_corpus_table(spark, large_sample, "documents")
    mixed = write_and_read(
        plan_curriculum(docs, queries.assign_rotating_schedules(docs)).arrange(docs),
        f"{tmp_path}/mixed",
    )
    packed = corpus_pipeline.pack_sequences(
        spark, mixed.select(*DOCUMENT_COLUMNS), large_sample
    ).drop("ids")
    mix_positions = mixed.select("doc_id", "epoch", F.col("position").alias("time"))
    pieces = packed.join(mix_positions, ["doc_id", "epoch"]).toPandas()
    assert (
        len(mixed.inputFiles()) > 1
        and pieces.sort_values("position").time.is_monotonic_increasing
    )
    assert (pieces.piece == 0).sum() == mixed.count() and not pieces.duplicated(
        ["doc_id", "epoch", "piece"]
    ).any()
    assert pieces.time.rank().corr(pieces.sequence_id.rank()) > 0.95
    assert (
        pieces.sequence_id.max() + 1
        == pieces.sequence_id.nunique()
        < 1.01 * pieces.length.sum() / 2048
    )


@pytest.fixture
def on_odd_rows(spark, sample, tmp_path):
    """Return a function that runs a stage (on the edge-case rows by default) and collects its output."""

    def run_stage(stage, rows=EDGE_CASE_ROWS):
        conflicting_columns = [
            "score",
            "secrets",
            "position",
            "epoch",
            "length",
            "origin",
        ]
        docs = with_conflicting_columns(
            create_small_dataframe(spark, rows, SCHEMAS["documents"]),
            conflicting_columns,
        )
        result = write_and_read(stage(spark, docs, sample), f"{tmp_path}/result")
        assert (
            tuple(result.columns) == DOCUMENT_COLUMNS
            or stage == corpus_pipeline.pack_sequences
        )
        return result.collect()

    return run_stage


def test_toxicity_filter_keeps_edge_case_rows(on_odd_rows):
    assert Counter(on_odd_rows(corpus_pipeline.drop_toxic)) == Counter(EDGE_CASE_ROWS)


def test_near_dedup_deduplicates_blank_texts_and_identical_rows(on_odd_rows):
    assert Counter(on_odd_rows(corpus_pipeline.drop_near_duplicates)) == Counter(
        EDGE_CASE_ROWS[:1] + EDGE_CASE_ROWS[3:-1]
    )


def test_secret_scan_changes_only_secrets_and_char_counts(on_odd_rows):
    # The password is a dummy test value.
    actual = on_odd_rows(
        corpus_pipeline.redact_secrets,
        [*EDGE_CASE_ROWS, (None, "é password=12345678 é", None, None, 0)],
    )
    expected = [
        (*row[:4], None if row[1] is None else len(row[1])) for row in EDGE_CASE_ROWS
    ]
    assert Counter(actual) == Counter(
        [*expected, (None, "é [REDACTED] é", None, None, 14)]
    )


def test_single_source_mix_returns_each_non_blank_document_once(on_odd_rows):
    expected = [(*row[:4], len(row[1])) for row in EDGE_CASE_ROWS[3:-1]]
    assert Counter(on_odd_rows(corpus_pipeline.mix_sources)) == Counter(expected)


def test_packing_preserves_token_ids_and_order_of_edge_case_rows(on_odd_rows):
    pieces = sorted(
        on_odd_rows(corpus_pipeline.pack_sequences), key=lambda piece: piece.piece
    )
    tokenizer = Tokenizer.from_file(queries.resolve_tokenizer_path())
    for position, (doc_id, text, *_) in enumerate(EDGE_CASE_ROWS):
        doc_pieces = [piece for piece in pieces if piece.position == position]
        assert {(piece.doc_id, piece.epoch) for piece in doc_pieces} == {
            (doc_id, int(position == len(EDGE_CASE_ROWS) - 1))
        }
        assert sum((piece.ids for piece in doc_pieces), []) == [
            *tokenizer.encode(text or "", add_special_tokens=False).ids,
            0,
        ]


@pytest.mark.parametrize("query", QUERIES, ids=lambda query: query.__name__)
def test_empty_tables_return_no_rows(spark, empty_corpus, query):
    assert query(spark, empty_corpus).collect() == []
