"""Synthetic texts and DataFrames for the tests."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visionframe.runtime import create_small_dataframe

EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\n",
    "one",
    "Zwei  WÖRTER",
    "emoji \U0001f600 and no-break\x0bspace\r\nthen a line",
)


def random_text(seed: int, num_words: int, vocabulary: int = 5_000) -> str:
    """Generate a seeded string of random words that contain no digits."""
    rng = random.Random(seed)
    numeric_text = " ".join(str(rng.randrange(vocabulary)) for _ in range(num_words))
    return numeric_text.translate(str.maketrans("0123456789", "ghijklmnop"))


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a DataFrame from the texts, using each text's index as its ``doc_id``."""
    return create_small_dataframe(
        spark, enumerate(texts), "doc_id long, text string"
    ).repartition(3)


def with_conflicting_columns(df: DataFrame, column_names: Sequence[str]) -> DataFrame:
    """Add dummy string columns to test name and type collisions with an operator's own columns."""
    return df.withColumns({name: F.lit("clash") for name in column_names})
