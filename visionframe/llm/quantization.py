"""Compress vectors to a few bytes with product quantization (Jégou et al., TPAMI 2011) in exact integer arithmetic.

Each vector is scaled, floored and split into equal-length subvectors, and each subvector is replaced by the index of
the nearest centroid in its subspace's codebook. Distances and sums use :mod:`visionframe.llm.limbs`, so codebooks and
codes are bitwise identical across partitionings, processors and retries. Each training iteration makes one pass over
the vectors, and tasks emit only codebook-sized partial sums.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from visionframe.functions.vectors import is_finite_vector
from visionframe.llm import limbs
from visionframe.llm.buffers import (
    binary_array,
    get_data_and_offsets,
    iter_chunks,
    list_array,
)
from visionframe.runtime import ship_package

MAX_ENTRIES = 256

_VECTOR_BATCH_BYTES = 1 << 20
# Tasks emit partial sums as limbs of this width, so adding them cannot overflow a long at any Spark task count.
_SUM_LIMB_BITS = 31


@dataclass(frozen=True, eq=False)
class Codebooks:
    """Codebooks for vectors of length ``dimensions``. ``entries`` holds integers by (subspace, centroid, component)."""

    entries: np.ndarray
    dimensions: int
    scale: int

    def encode(self, vectors: DataFrame) -> DataFrame:
        """Add each ``embedding``'s ``code`` (one byte per subvector) and squared ``error`` in scaled integer units.

        Ties resolve to the lower index. An error that overflows a long is null, but its code is still exact. Invalid
        rows are dropped as in :func:`fit_codebooks`. Other columns are passed through; existing ``code`` and ``error``
        columns are overwritten.
        """

        @F.arrow_udf("code binary, error long")
        def encode_batch(embeddings: pa.Array) -> pa.Array:
            indices, distances = zip(
                *map(limbs.nearest_entries, self.parts_of(embeddings), self.entries),
                strict=True,
            )
            bits = max(map(limbs.bit_length, distances)) + len(distances).bit_length()
            errors = sum(limbs.widen_to_bits(distance, bits) for distance in distances)
            fits_int64 = errors <= np.iinfo(np.int64).max
            codes = np.stack(indices, axis=1).astype(np.uint8)
            codes = binary_array(
                codes.ravel(), np.arange(len(codes) + 1) * len(indices)
            ).cast(pa.binary())
            errors = pa.array(
                np.where(fits_int64, errors, 0).astype(np.int64), mask=~fits_int64
            )
            return pa.StructArray.from_arrays([codes, errors], ["code", "error"])

        ship_package(vectors.sparkSession)
        result = encode_batch("embedding")
        valid_vectors = vectors.filter(_is_valid_embedding(self.dimensions))
        return valid_vectors.withColumns(
            {"code": result["code"], "error": result["error"]}
        )

    def decode(self, code: Column) -> Column:
        """Reconstruct the vector for a code produced by :meth:`encode`, in the original units."""

        @F.arrow_udf("array<double>")
        def decode_batch(codes: pa.Array) -> pa.Array:
            indices = get_data_and_offsets(codes)[0].reshape(
                len(codes), len(self.entries)
            )
            centroids = self.entries.astype(np.float64)[
                np.arange(len(self.entries)), indices
            ].reshape(len(codes), -1)
            values = (centroids[:, : self.dimensions] / self.scale).ravel()
            return list_array(values, np.arange(len(codes) + 1) * self.dimensions)

        return decode_batch(code)

    def parts_of(self, embeddings: pa.ListArray) -> np.ndarray:
        """Split embeddings into scaled integer subvectors, indexed by (subspace, vector, component)."""
        parts, _, width = self.entries.shape
        values = np.zeros((len(embeddings), parts * width))
        values[:, : self.dimensions] = (
            embeddings.flatten().to_numpy().reshape(len(embeddings), self.dimensions)
        )
        return (
            limbs.floor_to_int(values * self.scale)
            .reshape(len(embeddings), parts, width)
            .swapaxes(0, 1)
        )

    def refined(self, vectors: DataFrame) -> Codebooks:
        """Run one iteration of Lloyd's algorithm, moving each non-empty cluster's centroid to its floored mean."""

        def compute_partial_sums(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            sums = np.zeros(shape, object)
            for chunk in iter_chunks(batches, _VECTOR_BATCH_BYTES):
                sums += np.stack(
                    list(
                        map(
                            _compute_cluster_stats,
                            self.parts_of(chunk["embedding"]),
                            self.entries,
                        )
                    )
                )
            for limb_index, limb_values in enumerate(
                limbs.split_into_limbs(sums.ravel(), _SUM_LIMB_BITS)
            ):
                cells = np.flatnonzero(limb_values)
                yield pa.record_batch(
                    {
                        "cell": cells,
                        "place": np.full(len(cells), limb_index),
                        "digit": limb_values[cells],
                    }
                )

        shape = (*self.entries.shape[:2], self.entries.shape[2] + 1)
        partial_sums = vectors.select("embedding").mapInArrow(
            compute_partial_sums, "cell long, place long, digit long"
        )
        cells, limb_indices, limb_sums = map(
            np.asarray,
            partial_sums.groupBy("cell", "place").sum("digit").toArrow().columns,
        )
        totals = np.zeros(shape, object)
        np.add.at(
            totals.reshape(-1),
            cells,
            limb_sums.astype(object) << _SUM_LIMB_BITS * limb_indices.astype(object),
        )
        sums = totals[:, :, :-1]
        counts = totals[:, :, -1:]
        means = np.where(counts > 0, sums // np.maximum(counts, 1), self.entries)
        return replace(
            self, entries=limbs.widen_to_bits(means, limbs.bit_length(means))
        )


def fit_codebooks(
    vectors: DataFrame,
    parts: int = 8,
    entries: int = 16,
    rounds: int = 6,
    scale: int = 4096,
) -> Codebooks:
    """Fit codebooks to all (``vec_id``, ``embedding``) rows, initializing from the vectors with the smallest ids.

    Each value x is converted to floor(``scale`` * x). Vectors are excluded if they are null or empty, contain a null or
    non-finite value, or differ from the most common length. Vectors are zero-padded to a multiple of ``parts``, and
    very long vectors only make the codebooks wider. Duplicate rows are each counted. Null ids sort last, and ties on id
    are broken by the vector. With fewer rows than ``entries``, each codebook has one centroid per row; empty input
    returns empty codebooks that encode nothing. Other columns are ignored.
    """
    if parts < 1 or not 1 <= entries <= MAX_ENTRIES:
        raise ValueError(
            f"A code needs at least one part, and a codebook 1 to {MAX_ENTRIES} entries."
        )
    ship_package(vectors.sparkSession)
    rows = vectors.select("vec_id", "embedding")
    length = F.size("embedding")
    length_counts = (
        rows.filter(_is_valid_embedding(length)).groupBy(length.alias("length")).count()
    )
    if not (most_common := length_counts.orderBy(F.desc("count"), "length").first()):
        return Codebooks(np.zeros((parts, 0, 0), np.int64), 0, scale)

    valid_vectors = rows.filter(_is_valid_embedding(most_common.length))
    seeds = (
        valid_vectors.orderBy(F.asc_nulls_last("vec_id"), "embedding")
        .limit(entries)
        .toArrow()["embedding"]
    )
    template = Codebooks(
        np.zeros((parts, 0, -(-most_common.length // parts)), np.int64),
        most_common.length,
        scale,
    )
    codebooks = replace(template, entries=template.parts_of(seeds.combine_chunks()))
    for _ in range(rounds):
        codebooks = codebooks.refined(valid_vectors)
    return codebooks


def _is_valid_embedding(length: Column | int) -> Column:
    return is_finite_vector(F.col("embedding"), length)


def _compute_cluster_stats(parts: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Return, for each centroid, the sum of the subvectors assigned to it, followed by their count."""
    membership = (
        limbs.nearest_entries(parts, entries)[0] == np.arange(len(entries))[:, None]
    )
    return limbs.exact_matmul(
        membership.astype(np.int64),
        np.column_stack([parts, np.ones(len(parts), np.int64)]),
    )
