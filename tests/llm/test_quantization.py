import hashlib
import math
import random
from collections import Counter
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.made_up import with_conflicting_columns
from tests.support import naive
from visionframe.llm import limbs, queries
from visionframe.llm.quantization import fit_codebooks
from visionframe.llm.tables import SCHEMAS
from visionframe.runtime import create_small_dataframe
from visionframe.sources.tables import get_table_path

VECTORS_SCHEMA = "vec_id long, embedding array<float>"


def reference_quantization(vectors, parts=8, entries=16, rounds=6):
    """Return the flattened codebooks and each vector's code and error. The first vectors initialize the centroids."""
    width = math.ceil(len(vectors[0]) / parts)
    fixed_point = [
        [math.floor(Fraction(float(np.float32(x))) * 4096) for x in vector]
        + [0] * parts
        for vector in vectors
    ]
    codebooks = []
    codes = [b""] * len(vectors)
    errors = [0] * len(vectors)

    def find_nearest(point, codebook):
        return min(
            (sum((a - b) ** 2 for a, b in zip(point, entry, strict=True)), i)
            for i, entry in enumerate(codebook)
        )

    for part in range(parts):
        points = [vector[part * width : (part + 1) * width] for vector in fixed_point]
        codebook = points[:entries]
        for _ in range(rounds):
            assignments = [find_nearest(point, codebook)[1] for point in points]
            for index in set(assignments):
                members = [
                    point
                    for point, cluster in zip(points, assignments, strict=True)
                    if cluster == index
                ]
                codebook[index] = [
                    sum(column) // len(members) for column in zip(*members, strict=True)
                ]
        codebooks += [value for entry in codebook for value in entry]
        for row, (distance, index) in enumerate(
            find_nearest(point, codebook) for point in points
        ):
            codes[row], errors[row] = (
                codes[row] + bytes([index]),
                errors[row] + distance,
            )
    return codebooks, codes, errors


@settings(deadline=None, max_examples=300)
@given(
    st.integers(0, 70),
    st.integers(0, 70),
    st.integers(1, 40),
    st.randoms(use_true_random=True),
)
def test_products_and_distances_are_exact_at_every_magnitude(
    left_bits, right_bits, inner_dim, rng
):
    def make_matrix(bits):
        choices = [
            -(1 << bits),
            (1 << bits) - 1,
            1 - (1 << bits),
            rng.randint(-(1 << bits), 1 << bits),
        ]
        return np.array(
            [
                [choices[0]] * inner_dim,
                [choices[1]] * inner_dim,
                rng.choices(choices, k=inner_dim),
            ],
            object,
        )

    left = make_matrix(left_bits)
    right = make_matrix(right_bits)
    points, entries = (
        limbs.widen_to_bits(matrix, limbs.bit_length(matrix))
        for matrix in (left, right)
    )
    assert limbs.exact_matmul(points, entries.T).tolist() == (left @ right.T).tolist()
    distances = ((left[:, None] - right) ** 2).sum(axis=2).tolist()
    expected = [[row.index(min(row)) for row in distances], list(map(min, distances))]
    assert [
        column.tolist() for column in limbs.nearest_entries(points, entries)
    ] == expected


def test_nearest_entries_is_exact_where_float64_loses_precision():
    points = np.full((1, 4), (1 << 28) + 1)
    entries = np.full((2, 4), (1 << 28) + 1) + [[0, 0, 0, 1], [0] * 4]
    float_entries = entries.astype(float)
    assert ((float_entries**2).sum(axis=1) - 2 * points @ float_entries.T).argmin() == 0
    nearest, distance = limbs.nearest_entries(points, entries)
    assert (nearest[0], distance[0], distance.dtype) == (1, 0, np.int64)


@pytest.mark.parametrize(
    "size", [2.0**-12, 2.0**14, 2.0**100], ids=["ties", "two limbs", "beyond a long"]
)
def test_codebooks_and_codes_match_reference(spark, scattered, size):
    rng = random.Random(1)
    vectors = [
        [size * (rng.randint(-3, 3) if row % 3 else 1) for _ in range(5)]
        for row in range(60)
    ]
    df = create_small_dataframe(spark, enumerate(vectors), VECTORS_SCHEMA).repartition(
        3
    )
    codebooks = fit_codebooks(df, parts=2, entries=5, rounds=3)
    expected_codebooks, codes, errors = reference_quantization(vectors, 2, 5, 3)
    assert codebooks.entries.ravel().tolist() == expected_codebooks
    rows = sorted(
        codebooks.encode(df)
        .withColumn("restored", codebooks.decode(F.col("code")))
        .collect()
    )
    assert [(row.code, row.error) for row in rows] == [
        (c, e if e < 2**63 else None) for c, e in zip(codes, errors)
    ]
    assert [
        (4096 * math.dist(row.embedding, row.restored)) ** 2 for row in rows
    ] == pytest.approx(errors)


def expected_rows(rows):
    codebooks, codes, errors = reference_quantization([vector for _, vector, _ in rows])
    digest = hashlib.sha256(",".join(map(str, codebooks)).encode()).hexdigest()
    error_by_label = Counter()
    for (*_, label), error in zip(rows, errors, strict=True):
        error_by_label[label] += error
    results = zip(rows, codes, errors, strict=True)
    return Counter(
        (key, code.hex(), error, error_by_label[label], digest)
        for (key, _, label), code, error in results
    )


@pytest.mark.parametrize("count", [2, 30])
def test_handles_edge_case_rows(spark, tmp_path, count):
    rng = random.Random(2)
    valid_rows = [
        (i, [rng.gauss() for _ in range(16)], [None, 0, 1][i % 3]) for i in range(count)
    ]
    valid_rows += [valid_rows[-1], (50, [0.0] * 16, None), (None, [-1e-30] * 16, 0)]
    invalid_vectors = [
        None,
        [],
        [1.0] * 15,
        *([value] + [1.0] * 15 for value in (None, math.nan, math.inf, -math.inf)),
    ]
    df = create_small_dataframe(
        spark,
        [(-1, vector, 0) for vector in invalid_vectors] + valid_rows[::-1],
        SCHEMAS["embeddings"],
    )
    df.write.parquet(get_table_path(str(tmp_path), "embeddings"))
    assert Counter(
        queries.vector_codes(spark, str(tmp_path)).collect()
    ) == expected_rows(valid_rows)
    conflicting_df = with_conflicting_columns(df, ["code", "error", "length", "count"])
    encoded_rows = (
        fit_codebooks(conflicting_df, rounds=0).encode(conflicting_df).collect()
    )
    assert {(len(row.code), row.length) for row in encoded_rows} == {
        (8, "clash")
    } and len(encoded_rows) == len(valid_rows)


def test_vector_codes_query_matches_reference(spark, sample):
    rows = sorted(tuple(row.values()) for row in naive.table(sample, "embeddings"))
    assert Counter(queries.vector_codes(spark, sample).collect()) == expected_rows(rows)
