import random
import re
from collections import Counter
from itertools import combinations

import pytest
import xxhash
from pyspark.sql import functions as F

from tests.llm.made_up import EDGE_CASE_TEXTS, random_text, with_conflicting_columns
from tests.support import naive
from visionframe.llm import queries
from visionframe.llm.components import connected_components
from visionframe.llm.simhash import (
    find_close_pairs,
    drop_near_duplicates,
    generate_candidate_pairs,
    find_near_duplicate_groups,
)
from visionframe.runtime import create_small_dataframe


def reference_simhash(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hash_bits = [
        f"{xxhash.xxh64(shingle.encode(), seed=42).intdigest():064b}"
        for shingle in shingles
    ]
    return int(
        "0"
        + "".join(
            "01"[2 * column.count("1") > len(column)]
            for column in zip(*hash_bits, strict=True)
        ),
        2,
    )


def brute_force_clusters(docs):
    fingerprints = {doc_id: reference_simhash(text) for doc_id, text in docs}
    clusters = {doc_id: {doc_id} for doc_id in fingerprints}
    for a, b in combinations(fingerprints, 2):
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 2:
            merged = clusters[a] | clusters[b]
            clusters.update(dict.fromkeys(merged, merged))
    return sorted(
        (doc_id, fingerprints[doc_id], min(clusters[doc_id])) for doc_id, _ in docs
    )


@pytest.mark.parametrize("distance", [1, 2, 3])
def test_finds_all_pairs_within_hamming_distance(spark, distance):
    rng = random.Random(distance)
    values = [rng.getrandbits(64) for _ in range(60)]
    for bits in [range(64)] * 500 + [range(23)] * 500:
        values.append(
            rng.choice(values)
            ^ sum(1 << bit for bit in rng.sample(bits, rng.randint(1, 3)))
        )
    skewed_values = [values[0] ^ (offset << 24) for offset in range(400)]
    values = list(dict.fromkeys(values + skewed_values))
    df = create_small_dataframe(
        spark,
        enumerate(value - (1 << 63) for value in values),
        "node long, fingerprint long",
    )
    expected = [
        (a, b)
        for (a, x), (b, y) in combinations(enumerate(values), 2)
        if (x ^ y).bit_count() <= distance
    ]
    assert (
        sorted(tuple(sorted(pair)) for pair in find_close_pairs(df, distance).collect())
        == expected
    )


def test_unrelated_fingerprints_produce_few_candidate_pairs(spark):
    unrelated_df = spark.range(30_000).select(
        F.col("id").alias("node"), F.xxhash64("id").alias("fingerprint")
    )
    assert generate_candidate_pairs(unrelated_df, 2).filter("a != b").count() < 10


def test_connected_components_on_path_and_star_graphs(spark, scattered):
    path = random.Random(0).sample(range(120), 120)
    edges = [
        *zip(path, path[1:], strict=False),
        *((999, leaf) for leaf in range(500, 600)),
        (7, 7),
        (2_000, 2_000),
    ]
    roots = dict(
        connected_components(
            create_small_dataframe(spark, edges * 2, "a long, b long")
        ).collect()
    )
    assert roots == dict.fromkeys(range(1, 120), 0) | dict.fromkeys(
        [*range(501, 600), 999], 500
    )


def test_handles_edge_case_rows(spark):
    long_text = random_text(1, 50_000)
    docs = [
        *enumerate(EDGE_CASE_TEXTS),
        (10, long_text),
        (10, long_text),
        (11, long_text.upper() + " more"),
        (12, "zwei wÖrter"),
    ]
    docs += [(doc_id, "copied many times over") for doc_id in range(100, 300)]
    df = create_small_dataframe(
        spark, [*docs, (None, "no id")], "doc_id long, text string"
    )
    df = with_conflicting_columns(df, ["fingerprint", "component_id", "row", "copy"])
    rows = Counter(
        (key, value % (1 << 64), root)
        for key, value, root in find_near_duplicate_groups(df).collect()
    )
    assert rows == Counter(
        [*brute_force_clusters(docs), (None, reference_simhash("no id"), None)]
    )
    deduplicated_df = drop_near_duplicates(df)
    assert deduplicated_df.columns == df.columns
    assert Counter(row.doc_id for row in deduplicated_df.collect()) == Counter(
        [0, 3, 4, 5, 10, 100, None]
    )


def test_duplicate_and_null_ids_do_not_merge_or_drop_groups(spark):
    a, b, c, d, e = (random_text(seed, 30) for seed in range(5))
    docs = [
        (1, a),
        (5, a),
        (5, b),
        (9, b),
        (5, c),
        (None, c),
        (None, d),
        (None, d),
        (None, e),
    ]
    df = create_small_dataframe(spark, docs, "doc_id long, text string")
    actual = Counter(
        (value % (1 << 64), root)
        for _, value, root in find_near_duplicate_groups(df).collect()
    )
    min_id_by_text = {a: 1, b: 5, c: 5, d: None, e: None}
    assert actual == Counter(
        (reference_simhash(text), min_id_by_text[text]) for _, text in docs
    )
    assert Counter(
        (text, key) for key, text in drop_near_duplicates(df).collect()
    ) == Counter(min_id_by_text.items())


def test_near_duplicates_query_matches_brute_force(spark, sample):
    expected = brute_force_clusters(
        [(doc["doc_id"], doc["text"]) for doc in naive.table(sample, "documents")]
    )
    assert sorted(queries.near_duplicates(spark, sample).collect()) == [
        (k, f"{v:016x}", r) for k, v, r in expected
    ]
