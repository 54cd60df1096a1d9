"""Predefined queries over a directory of corpus tables. Each applies one operator to an entire table."""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from visionframe.llm import (
    chat,
    decontamination,
    divergence,
    language,
    mixing,
    neighbours,
    packing,
    passages,
    quality,
    quantization,
    secret_scan,
    simhash,
    toxicity,
)
from visionframe.llm.tables import read_corpus_table
from visionframe.llm.tokens import tokenize_pieces
from visionframe.operators.keys import salted_join
from visionframe.runtime import repartition_small_scan, materialize

TOKENIZER_FILE = "byte_bpe_50k.json"

# Source weights at the start, middle and end of training. The means are 1, 2 and 3: low weights decay, high ones grow.
ROTATING_SCHEDULES = ((1.5, 1.0, 0.5), (2.0, 2.0, 2.0), (2.5, 3.0, 3.5))


def source_mix(spark: SparkSession, tables: str) -> DataFrame:
    """Return the words sampled per document under :func:`assign_rotating_schedules`, ordered by first use."""
    schedules = assign_rotating_schedules(read_corpus_table(spark, tables, "documents"))
    summary = mixing.plan_curriculum(
        _read_documents(spark, tables), schedules
    ).summary()
    first_use_df = summary.withColumn("position", F.get("positions", 0)).drop(
        "positions"
    )
    return first_use_df.orderBy(F.asc_nulls_last("position"), "doc_id")


def packed_sequences(
    spark: SparkSession, tables: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the position of each tokenized document chunk within packed sequences of 2,048 tokens."""
    chunks = tokenize_pieces(
        _read_documents(spark, tables),
        resolve_tokenizer_path(tokenizer_dir),
        keep_ids=False,
    )
    return packing.pack_pieces(chunks)


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """Predict each document's language with a neural network trained without the ``held_out`` fold (25%)."""
    held_out = _assign_fold(4) == 2
    model = language.fit_language_model(
        read_corpus_table(spark, tables, "documents").where(~held_out)
    )
    pred_df = _read_documents(spark, tables).withColumn(
        "guess", model.predict(spark, F.col("text"))
    )
    return pred_df.select(
        "doc_id", held_out.alias("held_out"), "guess.*"
    ).withColumnRenamed("language", "lang_pred")


def compute_chat_digests(formatted_df: DataFrame) -> DataFrame:
    """Parse formatted conversations and return counts and SHA-256 digests of their turns and loss-masked text.

    Partial digests cannot be combined, and Spark's ``sha2`` needs the full text in one row, so multi-part
    conversations (and only those) are streamed through Python.
    """
    turns = chat.parse_turns(F.col("formatted"), F.col("continued_role"))
    masked_text = F.array_join(
        chat.extract_masked_texts(F.col("formatted"), F.col("loss_spans")), ""
    )
    transcript = F.transform(
        "turns",
        lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")),
    )
    parts_df = formatted_df.withColumns({"turns": turns, "masked": masked_text}).select(
        "conv_id",
        "part",
        "n_parts",
        F.size("turns").cast("long").alias("n_turns"),
        F.array_join(transcript, "").cast("binary").alias("transcript"),
        F.length("masked").cast("long").alias("loss_chars"),
        F.col("masked").cast("binary").alias("masked"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
    is_multipart = F.col("n_parts") > 1
    digests_df = parts_df.where(~is_multipart).select(
        "conv_id",
        "n_turns",
        F.sha2("transcript", 256).alias("turns_sha256"),
        "loss_chars",
        F.sha2("masked", 256).alias("loss_sha256"),
        "formatted_chars",
    )
    if formatted_df.where(is_multipart).isEmpty():
        return digests_df
    return digests_df.union(
        _compute_streaming_digests(parts_df.where(is_multipart), digests_df.schema)
    )


def toxicity_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Predict each document's toxicity probability with a model trained without the ``held_out`` labels (20%)."""
    held_out = _assign_fold(5) == 0
    train_labels = read_corpus_table(spark, tables, "labels").where(~held_out)
    model = toxicity.fit_toxicity(
        read_corpus_table(spark, tables, "documents"), train_labels
    )
    score = model.score(spark, F.col("text"))
    scored_df = _read_documents(spark, tables).select(
        "doc_id", held_out.alias("held_out"), score.alias("score")
    )
    return scored_df.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def repeated_passages(spark: SparkSession, tables: str) -> DataFrame:
    """Remove from each document any passage of 50 or more words that occurs earlier in the corpus."""
    return passages.remove_repeated_passages(_read_documents(spark, tables))


def secret_spans(spark: SparkSession, tables: str) -> DataFrame:
    """Return each document's secret counts, a digest of known-pattern matches, and all spans as ``kind:start:end``."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def serialize_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    pattern_kinds = ("assign", "access", "hex")
    return secret_scan.with_secrets(_read_documents(spark, tables)).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in pattern_kinds
        ),
        F.sha2(serialize_spans(filter_by_kind(*pattern_kinds)), 256).alias(
            "base_sha256"
        ),
        serialize_spans(F.col("secrets")).alias("spans"),
        F.size(filter_by_kind("random")).cast("long").alias("n_random"),
    )


def nearest_neighbours(spark: SparkSession, tables: str) -> DataFrame:
    """Return the top 20 neighbours by inner product, excluding itself, of each vector whose id is divisible by 20."""
    vectors = read_corpus_table(spark, tables, "embeddings")
    return neighbours.build_index(vectors).search(
        vectors.where(F.col("vec_id") % 20 == 0), k=20
    )


def near_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Return each document's hex-encoded SimHash and the smallest id in its near-duplicate group."""
    groups = simhash.find_near_duplicate_groups(
        _read_documents(spark, tables), shingle_words=3, max_distance=2
    )
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def quality_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Return each document's quality signals, its counts of source-level boilerplate, and whether it is kept."""
    signals = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    results = quality.apply_quality_rules(_read_documents(spark, tables), host="source")
    return results.select(
        "doc_id",
        *signals,
        "base_failed",
        "kept",
        "n_removed_lines",
        "n_removed_words",
        "depleted",
    )


def source_divergence(spark: SparkSession, tables: str) -> DataFrame:
    """Rank, per language and source, the other sources by distance (``pair``) and 50 distinctive terms (``term``)."""
    term_freqs = divergence.term_shares(_read_documents(spark, tables))
    pairs_df, terms_df = (
        df.toDF("lang", "source", "item", "value", "rank").withColumn(
            "part", F.lit(part)
        )
        for part, df in (
            ("pair", term_freqs.source_distances()),
            ("term", term_freqs.typical_terms()),
        )
    )
    return pairs_df.union(terms_df).select(
        "lang", "source", "part", "item", "value", "rank"
    )


def benchmark_leaks(spark: SparkSession, tables: str) -> DataFrame:
    """Return each document's count of words covered by benchmark 10-grams, and a digest of the matched item ids."""
    leaks = decontamination.find_leaks(
        _read_documents(spark, tables), read_corpus_table(spark, tables, "benchmark")
    )
    item_ids_csv = F.array_join(
        F.sort_array(F.col("item_ids").cast("array<string>")), ","
    )
    return leaks.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(item_ids_csv, 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def vector_codes(spark: SparkSession, tables: str) -> DataFrame:
    """Return each vector's 8-byte code in hex, its quantization error, its label's total error and a codebook digest.

    Null labels form their own group. A total error that overflows a long is null.
    """
    vectors = read_corpus_table(spark, tables, "embeddings")
    codebooks = quantization.fit_codebooks(vectors)
    codes = materialize(
        codebooks.encode(vectors).select(
            "vec_id", "code", "error", F.struct("label").alias("label")
        )
    )
    label_error = F.when(F.count("error") == F.count("*"), F.try_sum("error")).alias(
        "label_error"
    )
    digest = hashlib.sha256(
        ",".join(map(str, codebooks.entries.flat)).encode()
    ).hexdigest()
    return salted_join(
        codes, codes.groupBy("label").agg(label_error), ["label"], "inner", ["vec_id"]
    ).select(
        "vec_id",
        F.lower(F.hex("code")).alias("code"),
        "error",
        "label_error",
        F.lit(digest).alias("codebooks_sha256"),
    )


def assign_rotating_schedules(docs: DataFrame) -> DataFrame:
    """Assign ``ROTATING_SCHEDULES`` round-robin to the sources, sorted by code point with nulls last."""
    source_index = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    schedule = F.lit([list(weights) for weights in ROTATING_SCHEDULES])[
        source_index % len(ROTATING_SCHEDULES)
    ]
    return docs.select("source").distinct().withColumn("schedule", schedule)


def resolve_tokenizer_path(tokenizer_dir: str | None = None) -> str:
    """Return the path of the byte-level BPE file in ``tokenizer_dir``, falling back to ``$TOKENIZER_DIR``."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def _compute_streaming_digests(parts_df: DataFrame, schema: StructType) -> DataFrame:
    """Hash each conversation incrementally. Spark's sort can spill, so a task only needs memory for one batch."""
    arrow_schema = to_arrow_schema(schema)

    def hash_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            batch.slice(i, 1).to_pylist()[0]
            for batch in batches
            for i in range(batch.num_rows)
        )
        for conv_id, conv_parts in groupby(rows, key=lambda row: row["conv_id"]):
            turns_hash = hashlib.sha256()
            loss_hash = hashlib.sha256()
            counts = dict.fromkeys(("n_turns", "loss_chars", "formatted_chars"), 0)
            for part in conv_parts:
                turns_hash.update(part["transcript"])
                loss_hash.update(part["masked"])
                counts = {name: count + part[name] for name, count in counts.items()}
            row = {
                "conv_id": conv_id,
                "turns_sha256": turns_hash.hexdigest(),
                "loss_sha256": loss_hash.hexdigest(),
                **counts,
            }
            yield pa.RecordBatch.from_pylist([row], arrow_schema)

    return (
        parts_df.repartition("conv_id")
        .sortWithinPartitions("conv_id", "part")
        .mapInArrow(hash_partition, schema)
    )


def _read_documents(spark: SparkSession, tables: str) -> DataFrame:
    return repartition_small_scan(read_corpus_table(spark, tables, "documents"))


def _assign_fold(num_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % num_folds
