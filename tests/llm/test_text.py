import random

from pyspark.sql import functions as F

from visionframe.llm.text import extract_substrings
from visionframe.runtime import create_small_dataframe


def test_substrings_match_python_slices_across_block_boundaries(spark):
    text = "".join(random.Random(0).choices("a\n\r\x85é\U0001f600", k=4_096))
    offsets = [0, 1, 1_023, 1_024, 1_025, 2_048, 3_500, 4_095, 4_096]
    spans = [(start, end) for start in offsets for end in offsets if start <= end]
    rows = [(text, spans), (text, []), ("", [(0, 0)])]
    df = create_small_dataframe(
        spark, rows, "text string, spans array<struct<start: long, end: long>>"
    )
    actual = [
        row[0]
        for row in df.select(
            extract_substrings(F.col("text"), F.col("spans"))
        ).collect()
    ]
    assert actual == [
        [row_text[start:end] for start, end in row_spans]
        for row_text, row_spans in rows
    ]
