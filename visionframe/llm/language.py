"""Language identification with a byte-level convolutional network applied to every window of each text."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from visionframe.defaults import SEED
from visionframe.llm.buffers import get_data_and_offsets
from visionframe.llm.byte_network import PADDING, ByteNetwork
from visionframe.llm.samples import draw_balanced_sample
from visionframe.runtime import ship_package

UNDETERMINED = "und"

_WINDOWS_PER_BATCH = 64
_IS_LETTER_BYTE = np.array(
    [value >= 0x80 or chr(value).isalpha() for value in range(PADDING)] + [False]
)


@dataclass(frozen=True)
class LanguageTrainingConfig:
    """Network architecture, training hyperparameters and size limits for the training sample."""

    window: int = 128
    widths: tuple[int, ...] = (2, 3, 4)
    filters_per_width: int = 16
    dimensions: int = 8
    steps: int = 600
    batch_windows: int = 64
    rate: float = 0.01
    max_rows: int = 8_000
    max_bytes: int = 16 << 20


@dataclass(frozen=True)
class LanguageModel:
    languages: tuple[str, ...]
    network: ByteNetwork | None
    window: int

    def predict(self, spark: SparkSession, text: Column) -> Column:
        """Return a struct with the most likely ``language`` of each full text and its ``score`` between 0 and 1.

        Ties go to the first language in sorted order. Null texts and texts with no letters return ``und`` with score 0,
        as do all texts if the model had no training data.
        """
        undetermined = F.struct(
            F.lit(UNDETERMINED).alias("language"), F.lit(0.0).alias("score")
        )
        if self.network is None:
            return undetermined
        ship_package(spark)

        @F.arrow_udf("language string, score double")
        def identify_language(texts: pa.Array) -> pa.Array:
            probs = self.shares(texts)
            labels = np.where(
                probs.any(axis=1),
                np.array(self.languages, object)[probs.argmax(axis=1)],
                UNDETERMINED,
            )
            return pa.StructArray.from_arrays(
                [pa.array(labels, pa.string()), probs.max(axis=1)],
                ["language", "score"],
            )

        return identify_language(F.when(text.rlike(r"\p{L}"), text).otherwise(""))

    def shares(self, texts: pa.Array) -> np.ndarray:
        """Return each text's language probabilities, averaged over its windows and weighted by letter byte count."""
        data, offsets = get_data_and_offsets(texts)
        counts = -(-np.diff(offsets) // self.window)
        text_idx = np.repeat(np.arange(len(texts)), counts)
        starts = (
            offsets[text_idx]
            + (np.arange(len(text_idx)) - (counts.cumsum() - counts)[text_idx])
            * self.window
        )
        weighted_sums = np.zeros((len(texts), len(self.languages)))
        for batch_start in range(0, len(text_idx), _WINDOWS_PER_BATCH):
            batch = slice(batch_start, batch_start + _WINDOWS_PER_BATCH)
            windows = self.windows(data, starts[batch], offsets[text_idx[batch] + 1])
            letter_counts = _IS_LETTER_BYTE[windows[:, : self.window]].sum(
                axis=1, keepdims=True
            )
            np.add.at(
                weighted_sums,
                text_idx[batch],
                letter_counts * self.network.probabilities(windows),
            )
        return weighted_sums / np.maximum(
            weighted_sums.sum(axis=1, keepdims=True), 1e-9
        )

    def windows(
        self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        """Extract byte windows, padded from ``ends`` on. They overlap by filter width - 1, so no n-gram is missed."""
        indices = starts[:, None] + np.arange(self.window + self.network.width - 1)
        return np.where(
            indices < ends[:, None], data.take(indices, mode="clip"), np.intp(PADDING)
        )


def fit_language_model(
    labelled_df: DataFrame, config: LanguageTrainingConfig = LanguageTrainingConfig()
) -> LanguageModel:
    """Train on random windows from a bounded sample of ``text`` and ``lang`` rows, using Adam with learning rate decay.

    Rows with a null value or empty text are dropped, duplicate rows count once, and other columns are ignored.
    """
    texts = labelled_df.select("text", F.col("lang").alias("label")).filter(
        F.col("text") != ""
    )
    sample = draw_balanced_sample(texts, config.max_rows, config.max_bytes)[0].toArrow()
    if not sample.num_rows:
        return LanguageModel((), None, config.window)
    languages, labels = np.unique(sample["label"].to_numpy(), return_inverse=True)
    data, offsets = get_data_and_offsets(sample["text"].combine_chunks())

    rng = np.random.default_rng(SEED)
    architecture = config.widths, config.filters_per_width, config.dimensions
    model = LanguageModel(
        tuple(languages),
        ByteNetwork.untrained(len(languages), *architecture, rng),
        config.window,
    )
    moments = [
        np.zeros((2, *parameter.shape)) for parameter in model.network.parameters
    ]
    for step in range(1, config.steps + 1):
        row_idx = rng.integers(len(labels), size=config.batch_windows)
        starts = rng.integers(offsets[row_idx], offsets[row_idx + 1])
        # Truncate about a third of the windows to simulate short texts and the final windows of long ones.
        ends = np.minimum(
            offsets[row_idx + 1],
            starts + rng.integers(4, 3 * config.window, len(row_idx)),
        )
        gradients = model.network.gradients(
            model.windows(data, starts, ends), labels[row_idx]
        )
        step_size = (
            config.rate
            * (1 - (step - 1) / config.steps)
            * np.sqrt(1 - 0.999**step)
            / (1 - 0.9**step)
        )
        for parameter, gradient, (exp_avg, exp_avg_sq) in zip(
            model.network.parameters, gradients, moments, strict=True
        ):
            exp_avg += 0.1 * (gradient - exp_avg)
            exp_avg_sq += 0.001 * (gradient**2 - exp_avg_sq)
            parameter -= step_size * exp_avg / (np.sqrt(exp_avg_sq) + 1e-8)
    return model
