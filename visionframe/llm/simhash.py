"""Near-duplicate detection using SimHash and an anchor-point similarity join (Afrati et al., ICDT 2014).

The anchors are the 4,096 codewords of the binary Golay code, applied to the low 23 bits of a fingerprint. The code has
covering radius 3, so every fingerprint has exactly one *home* anchor within Hamming distance 3. Any fingerprint within
distance d of it is then within 3 + d of that anchor. Each fingerprint therefore probes every anchor within 3 + d bits
(about 22 for d = 2) and is compared with the fingerprints that have that home anchor, so no matching pair is missed.

The number of fingerprints per anchor grows with the corpus, so they are further bucketed by the other 41 bits. These
are split into d + 4 blocks, and matching fingerprints must agree on four of them. For d = 2 a bucket thus fixes 39
bits, and among 10^10 unrelated fingerprints each collides with about one other. Identical fingerprints are deduplicated
first, and buckets that remain skewed are salted.
"""

from __future__ import annotations

from functools import cache
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from visionframe.functions.vectors import total
from visionframe.llm.components import connected_components
from visionframe.llm.text import DOCUMENT_KEY, document_key, text_or_empty
from visionframe.operators.keys import salted_join
from visionframe.runtime import materialize, ship_package, create_small_dataframe

HASH_SEED = 42
MAX_DISTANCE = 4
SHARED_BLOCKS = 4

# Binary Golay code parameters: length, check bits, covering radius and generator polynomial.
CODE_BITS = 23
CHECK_BITS = 11
COVERING_RADIUS = 3
GENERATOR = 0b110001110101


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """Compute the 64-bit SimHash of a text. A bit is set if it is set in over half of the shingles' XXH64 hashes.

    Words are split on ASCII whitespace, and A-Z is lowercased. A text with fewer than ``shingle_words`` words is
    treated as a single shingle, and a text with no words has fingerprint 0.
    """

    @F.arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_simhash(text.as_py(), shingle_words) for text in texts], pa.int64()
        )

    return simhash(text.cast("binary"))


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``, the smallest id in its connected component.

    Fingerprints match if their Hamming distance is at most ``max_distance``. Null and empty texts have fingerprint 0
    and are matched normally. Duplicate input rows produce duplicate output rows; rows with the same id but different
    texts are each matched on their own text. Rows with a null id are also matched, and a group containing only such
    rows has a null ``component_id``. Very long texts are hashed in full, in a single task. Other columns are ignored,
    and empty input returns an empty DataFrame.
    """
    hashed_df = materialize(_fingerprint_documents(docs, shingle_words))
    clusters_df = materialize(_cluster_fingerprints(hashed_df, max_distance))
    min_ids_df = clusters_df.groupBy("group").agg(
        F.min(f"first.{DOCUMENT_KEY}.doc_id").alias("component_id")
    )
    groups_df = salted_join(
        clusters_df.drop("first"), min_ids_df, ["group"], "inner", ["fingerprint"]
    ).drop("group")
    doc_hashes_df = hashed_df.select(f"{DOCUMENT_KEY}.doc_id", "fingerprint")
    return salted_join(doc_hashes_df, groups_df, ["fingerprint"], "inner", ["doc_id"])


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep exactly one row, with all its columns, from each group found by :func:`find_near_duplicate_groups`.

    The row with the smallest ``doc_id`` is kept, nulls last. Ties are broken by row content for deterministic results.
    """
    clusters_df = _cluster_fingerprints(
        _fingerprint_documents(docs, shingle_words), max_distance
    )
    keep_keys_df = clusters_df.groupBy("group").agg(
        F.min("first")[DOCUMENT_KEY].alias(DOCUMENT_KEY)
    )
    # Rank duplicate rows before the join so each task can drop its local duplicates ahead of the shuffle.
    window = Window.partitionBy(DOCUMENT_KEY).orderBy(
        F.col("row").dropFields("text").cast("string")
    )
    ranked_df = docs.select(document_key(), F.struct("*").alias("row")).withColumn(
        "copy", F.row_number().over(window)
    )
    return (
        ranked_df.filter(F.col("copy") == 1)
        .join(keep_keys_df, DOCUMENT_KEY)
        .select("row.*")
    )


def find_close_pairs(fingerprints_df: DataFrame, max_distance: int) -> DataFrame:
    """Return one edge (``a``, ``b``) per pair of distinct fingerprints within Hamming distance ``max_distance``."""
    left, right = F.col("host"), F.col("guest")
    is_match = (left < right) & (F.bit_count(left.bitwiseXOR(right)) <= max_distance)
    return (
        generate_candidate_pairs(fingerprints_df, max_distance)
        .filter(is_match)
        .select("a", "b")
        .distinct()
    )


def generate_candidate_pairs(
    fingerprints_df: DataFrame, max_distance: int
) -> DataFrame:
    """Generate the candidate pairs for :func:`find_close_pairs` from distinct fingerprints.

    Each ``host`` (a fingerprint at its home anchor) is paired with every ``guest`` that probes one of its buckets.
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(f"max_distance must be between 0 and {MAX_DISTANCE}.")
    # One row per way of flipping up to 3 + d of 23 bits: 44,552 rows for d = 2, regardless of corpus size.
    flips_df = create_small_dataframe(
        fingerprints_df.sparkSession,
        _build_anchor_flips(max_distance),
        "syndrome int, flips int",
    )
    value = F.col("fingerprint")
    excess = F.greatest(F.bit_count("flips") - COVERING_RADIUS, F.lit(0))
    masks = F.array(
        *(
            F.lit(np.array(_build_bucket_masks(max_distance, i)))
            for i in range(max_distance + 1)
        )
    )
    anchor = value.bitwiseAND((1 << CODE_BITS) - 1).bitwiseXOR(F.col("flips"))
    bucket = F.xxhash64(anchor.bitwiseOR(value.bitwiseAND(F.col("mask"))), "mask")
    bucketed_df = fingerprints_df.withColumn("syndrome", _syndrome_column(value)).join(
        F.broadcast(flips_df), "syndrome"
    )
    bucketed_df = bucketed_df.withColumn("mask", F.explode(masks[excess])).withColumn(
        "bucket", bucket
    )

    index_df = bucketed_df.filter(excess == 0).select(
        "bucket", value.alias("host"), F.col("node").alias("a")
    )
    probe_df = bucketed_df.select(
        "bucket", value.alias("guest"), F.col("node").alias("b")
    )
    return salted_join(index_df, probe_df, ["bucket"], "inner", ["host"])


def _fingerprint_documents(docs: DataFrame, shingle_words: int) -> DataFrame:
    ship_package(docs.sparkSession)
    return docs.select(
        document_key(), fingerprint(text_or_empty(), shingle_words).alias("fingerprint")
    )


def _cluster_fingerprints(hashed_df: DataFrame, max_distance: int) -> DataFrame:
    """Return each distinct ``fingerprint`` with its ``first`` document and its ``group``.

    The group is the smallest fingerprint in the connected component. Edges connect fingerprints rather than ids, so two
    texts that share an id do not cause their groups to merge.
    """
    nulls_last_key = F.struct(
        F.col(f"{DOCUMENT_KEY}.doc_id").isNull().alias("has_no_id"), DOCUMENT_KEY
    )
    distinct_df = materialize(
        hashed_df.groupBy("fingerprint").agg(F.min(nulls_last_key).alias("first"))
    )
    nodes_df = distinct_df.withColumn("node", F.col("fingerprint"))
    components_df = nodes_df.join(
        connected_components(find_close_pairs(nodes_df, max_distance)), "node", "left"
    )
    return components_df.select(
        "fingerprint", "first", F.coalesce("root", "node").alias("group")
    )


def _simhash(text: bytes | None, shingle_words: int) -> int:
    words = (text or b"").lower().split()
    shingles = map(
        b" ".join,
        zip(
            *(words[shift:] for shift in range(min(shingle_words, len(words)))),
            strict=False,
        ),
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8")
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )
    return int.from_bytes(
        np.packbits(bit_counts > len(hashes) // 2).tobytes(), "little", signed=True
    )


@cache
def _build_anchor_flips(max_distance: int) -> list[tuple[int, int]]:
    """Return (syndrome, flip mask) pairs. XORing a value of that syndrome with the mask gives an anchor."""
    weights = range(COVERING_RADIUS + max_distance + 1)
    all_flips = (
        sum(1 << bit for bit in bits)
        for weight in weights
        for bits in combinations(range(CODE_BITS), weight)
    )
    return [(_compute_syndrome(flips), flips) for flips in all_flips]


@cache
def _build_bucket_masks(max_distance: int, excess: int) -> list[int]:
    """Return the high-bit masks used to bucket a fingerprint at an anchor ``excess`` bits beyond the covering radius.

    Such a fingerprint differs from every fingerprint with that home anchor in at least ``excess`` of the low 23 bits,
    so fewer blocks can differ. Masks are chosen by greedy set cover, until every set of blocks that may differ is
    disjoint from some mask. Fingerprints at their home anchor are indexed under all of these masks.
    """
    num_blocks = max_distance + SHARED_BLOCKS
    blocks = [
        sum(1 << bit for bit in range(start, 64, num_blocks))
        for start in range(CODE_BITS, CODE_BITS + num_blocks)
    ]
    candidate_masks = list(map(sum, combinations(blocks, SHARED_BLOCKS)))
    uncovered, selected = (
        list(map(sum, combinations(blocks, max_distance - excess))),
        [],
    )
    while uncovered:
        selected.append(
            max(
                candidate_masks,
                key=lambda mask: sum(not mask & diff_mask for diff_mask in uncovered),
            )
        )
        uncovered = [diff_mask for diff_mask in uncovered if diff_mask & selected[-1]]
    return list(map(_to_signed_int64, selected))


def _compute_syndrome(value: int) -> int:
    """Return the syndrome of a 23-bit value: its remainder modulo the generator polynomial, or 0 for a codeword."""
    while value.bit_length() > CHECK_BITS:
        value ^= GENERATOR << (value.bit_length() - CHECK_BITS - 1)
    return value


def _syndrome_column(value: Column) -> Column:
    """Apply :func:`_compute_syndrome` to a column's low 23 bits. It is linear, so each output bit is a parity check."""
    parity_masks = [
        sum((_compute_syndrome(1 << bit) >> row & 1) << bit for bit in range(CODE_BITS))
        for row in range(CHECK_BITS)
    ]
    return total(
        F.bit_count(value.bitwiseAND(mask)) % 2 * (1 << row)
        for row, mask in enumerate(parity_masks)
    )


def _to_signed_int64(bits: int) -> int:
    return bits - (bits >> 63 << 64)
