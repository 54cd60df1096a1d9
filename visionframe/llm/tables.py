"""Schemas and reader for the text corpus tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from visionframe.sources.tables import get_table_path

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
    "benchmark": "item_id bigint, text string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}
DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def read_corpus_table(
    spark: SparkSession, tables_dir: str, table_name: str
) -> DataFrame:
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        get_table_path(tables_dir, table_name)
    )
