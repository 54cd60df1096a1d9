"""Toxicity scoring with logistic regression on hashed word n-grams and skip-grams.

The model is trained with FTRL-proximal (McMahan et al., "Ad Click Prediction: a View from the Trenches", 2013). It uses
per-feature learning rates, and L1 regularization leaves nearly all weights at exactly 0, so only a small sparse vector
is broadcast. Each n-gram is scaled by its absolute log-count ratio (Wang and Manning, "Baselines and Bigrams", 2012),
so the thousands of neutral n-grams in a long text do not outweigh the few toxic ones.
"""

from __future__ import annotations

import math
import re
import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from visionframe.defaults import SEED
from visionframe.llm.samples import draw_balanced_sample
from visionframe.runtime import ship_package

_TOKEN_PATTERN = re.compile(r"\w+")
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class NgramHasher:
    """Feature hasher that maps n-grams to ``bits``-bit indices of binary presence features.

    Each shape lists word offsets from the first word: ``(0, 1)`` is a bigram and ``(0, 2)`` is a skip-gram.
    """

    shapes: tuple[tuple[int, ...], ...] = ((0,), (0, 1), (0, 2))
    bits: int = 22

    def of(self, text: str | None) -> np.ndarray:
        """Return the feature index of every n-gram in the lowercased text, including duplicates."""
        tokens = _TOKEN_PATTERN.findall((text or "").lower())
        word_hashes = np.fromiter(
            map(zlib.crc32, map(str.encode, tokens)), np.uint64, len(tokens)
        )
        ngram_hashes = []
        for shape_index, shape in enumerate(self.shapes):
            count = max(len(word_hashes) - shape[-1], 0)
            hashes = np.uint64(shape_index << 32)
            for offset in shape:
                hashes = (hashes ^ word_hashes[offset : offset + count]) * _GOLDEN_RATIO
            ngram_hashes.append(hashes)
        return (np.concatenate(ngram_hashes) >> np.uint64(64 - self.bits)).astype(
            np.int32
        )


@dataclass(frozen=True)
class FtrlOptimizer:
    """FTRL-proximal optimizer with per-feature learning rate ``alpha / (beta + sqrt(sum of squared gradients))``."""

    alpha: float = 2.0
    beta: float = 1.0
    l1: float = 8.0
    l2: float = 0.01
    epochs: int = 8

    def fit(
        self,
        examples: Sequence[np.ndarray],
        labels: Sequence[int],
        size: int,
        prior: float = 0.0,
        values: np.ndarray | float = 1.0,
    ) -> np.ndarray:
        """Fit and return ``size`` feature coefficients followed by the bias, all additive to the log-odds ``prior``.

        Each example is an array of distinct feature indices. The feature ``values`` are the same for all examples and
        are already multiplied into the returned coefficients.
        """
        state = np.zeros((size + 1, 3), np.float32)
        state[:size, 2], state[size, 2] = values, 1
        rng = np.random.default_rng(SEED)
        for _ in range(self.epochs):
            for index in rng.permutation(len(examples)):
                features = np.append(examples[index], size)
                z, n, value = state.take(features, axis=0).T
                weights = self._weights(z, n)
                gradient = (
                    _sigmoid(prior + (weights * value).sum()) - labels[index]
                ) * value
                state[features, 1] = updated_n = n + gradient**2
                state[features, 0] = (
                    z
                    + gradient
                    - (np.sqrt(updated_n) - np.sqrt(n)) / self.alpha * weights
                )
        coefficients = np.zeros(size + 1, np.float32)
        is_active = np.abs(state[:, 0]) > self.l1
        z, n, value = state[is_active].T
        coefficients[is_active] = self._weights(z, n) * value
        return coefficients

    def _weights(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        return (z.clip(-self.l1, self.l1) - z) / (
            (self.beta + np.sqrt(n)) / self.alpha + self.l2
        )


@dataclass(frozen=True)
class ToxicityModel:
    """Sparse logistic regression model that stores only the nonzero weights of its ``2 ** grams.bits`` features."""

    grams: NgramHasher
    features: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, spark: SparkSession, text: Column) -> Column:
        """Return the probability that each full text is toxic. Null and empty texts are scored on the bias alone."""
        ship_package(spark)
        broadcast_model = spark.sparkContext.broadcast(self)

        @F.arrow_udf("double")
        def toxicity(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            model = broadcast_model.value
            weights = np.zeros(1 << model.grams.bits, np.float32)
            weights[model.features] = model.weights
            has_weight = weights != 0

            def predict_probability(text: str | None) -> float:
                features = model.grams.of(text)
                return _sigmoid(
                    model.bias
                    + weights[_distinct(features[has_weight[features]])].sum(
                        dtype=float
                    )
                )

            for texts in batches:
                yield pa.array(
                    [predict_probability(text.as_py()) for text in texts], pa.float64()
                )

        return toxicity(text)


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    hasher: NgramHasher = NgramHasher(),
    optimizer: FtrlOptimizer = FtrlOptimizer(),
    max_rows: int = 20_000,
    max_bytes: int = 32 << 20,
) -> ToxicityModel:
    """Fit a model to ``docs`` (``doc_id``, ``text``) and their ``labels`` (``doc_id``, ``toxic``: 0 for clean).

    Training uses a sample of full texts, limited by ``max_rows`` and ``max_bytes`` and class-balanced where possible.
    The bias is initialized to the log-odds over all labels. Labels are sampled first and broadcast, so the join does
    not shuffle the text. Rows with a null ID, text or label are dropped, duplicate rows count once and other columns
    are ignored. A text with both labels is an example of each class. With no toxic examples, every text scores 0.
    """
    is_toxic = (F.col("toxic").cast("int") != 0).cast("int")
    sampled_ids, id_rates = draw_balanced_sample(
        labels.select("doc_id", is_toxic.alias("label")), max_rows
    )
    labelled_docs = (
        docs.select("doc_id", "text")
        .join(F.broadcast(sampled_ids), "doc_id")
        .drop("doc_id")
    )
    sample, text_rates = draw_balanced_sample(labelled_docs, max_rows, max_bytes)
    sampling_rates = dict(
        id_rates.union(text_rates).groupBy("label").agg(F.product("rate")).collect()
    )
    if text_rates.filter(F.col("label") == 1).isEmpty():
        return ToxicityModel(
            hasher, np.empty(0, np.int32), np.empty(0, np.float32), -math.inf
        )

    examples, classes = [], []
    for row in sample.toLocalIterator():
        examples.append(_distinct(hasher.of(row.text)))
        classes.append(row.label)
    n_clean, n_toxic = (
        (classes.count(y) + 1) / sampling_rates.get(y, 1.0) for y in (0, 1)
    )
    prior = math.log(n_toxic / n_clean)
    size = 1 << hasher.bits
    coefficients = optimizer.fit(
        examples,
        classes,
        size,
        prior,
        np.abs(log_count_ratios(examples, classes, size)),
    )
    features = np.flatnonzero(coefficients[:-1]).astype(np.int32)
    return ToxicityModel(
        hasher, features, coefficients[features], prior + float(coefficients[-1])
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Keep rows whose ``text`` scores below ``threshold``, preserving all columns. Rows are scored independently."""
    return docs.filter(model.score(docs.sparkSession, F.col("text")) < threshold)


def log_count_ratios(
    examples: Sequence[np.ndarray],
    labels: Sequence[int],
    size: int,
    smoothing: float = 8.0,
) -> np.ndarray:
    """Return each feature's log ratio of toxic to clean counts, normalised by each class's share of all n-grams.

    Each feature gets ``smoothing`` neutral pseudocounts, so rare features stay close to 0.
    """
    counts = np.zeros((2, size), np.float32)
    for features, label in zip(examples, labels, strict=True):
        counts[label, features] += 1
    totals = counts.sum(axis=1, keepdims=True) + 1
    counts /= smoothing * totals / totals.sum()
    log_clean, log_toxic = np.log1p(counts, out=counts)
    return log_toxic - log_clean


def _distinct(features: np.ndarray) -> np.ndarray:
    sorted_features = np.sort(features)
    return sorted_features[np.diff(sorted_features, prepend=-1) > 0]


def _sigmoid(logit: float) -> float:
    return math.exp(min(logit, 0)) / (1 + math.exp(-abs(logit)))
