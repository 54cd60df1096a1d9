"""A blocked Bloom filter, built and applied in Spark, for key sets that are too large to broadcast.

The filter is split into pages, and all bits of a key fall in one page (Putze et al., "Cache-, Hash- and Space-Efficient
Bloom Filters", 2007). It is built with an aggregation by page and applied with a broadcast join on the page. There are
no false negatives. Its size is capped, so very large key sets only raise the false positive rate.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from visionframe.functions.bitmaps import PAGE_BITS, PAGE_BYTES, has_bit

MAX_FILTER_BYTES = 128 << 20
NUM_PROBES = 4

_POSITION_BITS = PAGE_BITS.bit_length() - 1


@dataclass(frozen=True)
class BloomFilter:
    """A Bloom filter of ``n_pages`` pages. ``pages`` holds the ``bits`` of each non-empty ``page``."""

    pages: DataFrame
    n_pages: int

    @classmethod
    def of(
        cls, hashes_df: DataFrame, count: int, bits_per_key: int = 16
    ) -> BloomFilter:
        """Build a filter from a single-column DataFrame of about ``count`` distinct 64-bit hashes.

        The false positive rate is 1 in 400 at 16 bits per key, and 1 in 70,000 at 64 bits per key.
        """
        n_pages = min(
            max(math.ceil(count * bits_per_key / PAGE_BITS), 1),
            MAX_FILTER_BYTES // PAGE_BYTES,
        )
        paged_df = (
            hashes_df.toDF("hash")
            .withColumn("page", _page(F.col("hash"), n_pages))
            .repartition("page")
        )
        positions_df = paged_df.select(
            "page", F.explode(F.array(*_bit_positions(F.col("hash")))).alias("position")
        )
        return cls(
            positions_df.groupBy("page").agg(
                F.bitmap_construct_agg("position").alias("bits")
            ),
            n_pages,
        )

    def keep(self, df: DataFrame, hash_col: Column) -> DataFrame:
        """Return the rows of ``df`` whose hash may be in the filter, without shuffling ``df``."""
        pages_df = F.broadcast(self.pages.toDF("_page", "_bits"))
        probes = [
            has_bit(F.col("_bits"), position) for position in _bit_positions(hash_col)
        ]
        return df.join(
            pages_df,
            [_page(hash_col, self.n_pages) == F.col("_page"), *probes],
            "left_semi",
        )

    def to_array(self) -> np.ndarray:
        """Collect the filter as one row of bytes per page, for use with :func:`probe_bloom_filter` on executors."""
        bits = np.zeros((self.n_pages, PAGE_BYTES), np.uint8)
        pages = self.pages.toArrow()
        for page, bitmap in zip(pages["page"], pages["bits"], strict=True):
            bits[page.as_py()] = np.frombuffer(bitmap.as_buffer(), np.uint8)
        return bits


def probe_bloom_filter(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Return the indices of the unsigned hashes that may be in the filter. Each probe skips already rejected hashes."""
    candidate_indices = np.arange(len(hashes))
    for probe in range(NUM_PROBES):
        position = (hashes + probe * (hashes >> _POSITION_BITS | 1)) & (PAGE_BITS - 1)
        byte = bits[(hashes >> 2 * _POSITION_BITS) % len(bits), position >> 3]
        is_set = (byte >> (position & 7).astype(np.uint8) & 1).astype(bool)
        candidate_indices = candidate_indices[is_set]
        hashes = hashes[is_set]
    return candidate_indices


def _page(hash_col: Column, n_pages: int) -> Column:
    return F.shiftrightunsigned(hash_col, 2 * _POSITION_BITS) % n_pages


def _bit_positions(hash_col: Column) -> list[Column]:
    start, step = (
        F.shiftright(hash_col, shift).bitwiseAND(PAGE_BITS - 1)
        for shift in (0, _POSITION_BITS)
    )
    return [
        (start + probe * step.bitwiseOR(1)) % PAGE_BITS for probe in range(NUM_PROBES)
    ]
