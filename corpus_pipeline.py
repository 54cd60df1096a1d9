"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the corpus table directory. All but the last stage
return only the columns of ``documents``. See each operator's docstring for how it handles null or empty text,
duplicate rows and empty tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visionframe.llm import mixing, packing, secret_scan, simhash, toxicity
from visionframe.llm.queries import assign_rotating_schedules, resolve_tokenizer_path
from visionframe.llm.tables import DOCUMENT_COLUMNS, read_corpus_table
from visionframe.runtime import new_scratch_path
from visionframe.sources.tables import write_and_read


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a toxicity model on the corpus labels and keep the documents that score below 0.5."""
    model = toxicity.fit_toxicity(
        *(read_corpus_table(spark, sf_dir, name) for name in ("documents", "labels"))
    )
    return toxicity.drop_toxic(docs.select(*DOCUMENT_COLUMNS), model)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster (SimHash of 3-word shingles, Hamming distance <= 2)."""
    return simhash.drop_near_duplicates(
        docs.select(*DOCUMENT_COLUMNS), shingle_words=3, max_distance=2
    )


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with a placeholder and recompute ``n_chars``. No documents are dropped."""
    redacted = secret_scan.redact_secrets(docs.select(*DOCUMENT_COLUMNS))
    return redacted.withColumn("n_chars", F.length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the documents in training order, each sampled zero or more times according to the source mix.

    The last document sampled from a source may be truncated, so ``n_chars`` is recomputed.
    """
    docs = docs.select(*DOCUMENT_COLUMNS)
    stream = mixing.plan_curriculum(docs, assign_rotating_schedules(docs)).arrange(docs)
    return stream.withColumn("n_chars", F.length("text").cast("long")).select(
        *DOCUMENT_COLUMNS
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack the resulting pieces into sequences of at most 2,048 tokens.

    Returns one row per piece, with its token ``ids``, its location in a sequence, and the ``position`` and ``epoch`` of
    its input row in the mix. Sequences are numbered in training order.
    """
    return packing.pack_stream(docs, resolve_tokenizer_path())


STAGES = [
    ("toxicity", drop_toxic),
    ("simhash_near_dedup", drop_near_duplicates),
    ("secret_scan", redact_secrets),
    ("source_mixing", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, writing each result under ``output`` (default: the shared scratch directory)."""
    output = output or new_scratch_path(spark, "corpus")
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = write_and_read(stage(spark, docs, sf_dir), f"{output}/{name}")
    return docs
