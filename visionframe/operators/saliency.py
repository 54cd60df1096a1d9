"""Saliency and occlusion maps for explaining model predictions.

Gradient saliency measures how sensitive a class logit is to each pixel (Simonyan et al., arXiv:1312.6034). Occlusion
needs no gradient and measures how much masking each patch lowers that logit (Zeiler and Fergus, arXiv:1311.2901).
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from itertools import product
from typing import Protocol

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, FloatType, StructType

from visionframe.defaults import BATCH_SIZE, INPUT_SIZE
from visionframe.functions import pixels
from visionframe.functions.vectors import floor_div
from visionframe.models.batching import Batcher, DeferredResult
from visionframe.models.classifier import BackboneClassifier, PictureModel, outputs_of
from visionframe.models.onnx import OnnxModel
from visionframe.operators.metrics import mean_of
from visionframe.operators.stages import map_pictures

# A rectangular image region, as (row slice, column slice).
_Region = tuple[slice, slice]
_EMPTY_REGION = np.s_[:0, :0]

# Non-nullable elements are stored without an extra definition level.
_MAP_TYPE = ArrayType(FloatType(), containsNull=False)


class DifferentiableModel(Protocol):
    """Model interface required for gradient saliency. Implementations must be picklable."""

    def input_gradient(self, tensor: np.ndarray, label: int) -> np.ndarray:
        """Return the gradient of one class logit with respect to a normalised height x width x 3 image."""


def saliency_maps(
    examples_df: DataFrame,
    model: DifferentiableModel,
    side: int = INPUT_SIZE,
    grid_size: int = 4,
) -> DataFrame:
    """Replace each image with the row-major ``saliency`` map for its ``label``, resizing the shorter side to ``side``.

    The map's mean, maximum and block sums over a ``grid_size`` x ``grid_size`` grid are added as separate columns, so
    maps can be filtered without reading the full array.
    """

    def explain(image: np.ndarray, label: int) -> Iterator[tuple]:
        saliency = _compute_saliency(
            model,
            pixels.resample(image, pixels.size_with_shorter_side(image, side)),
            label,
        )
        stats = saliency.mean(), saliency.max(), _grid_sums(saliency, grid_size)
        yield *saliency.shape, *stats, saliency.astype(np.float32).ravel()

    stats_schema = "mean_saliency double, max_saliency double, block_sums array<double>"
    output_schema = StructType.fromDDL(f"height int, width int, {stats_schema}")
    return map_pictures(
        examples_df, explain, output_schema.add("saliency", _MAP_TYPE), ["label"]
    )


def class_saliency(
    examples_df: DataFrame, model: DifferentiableModel, cell_size: int = 16
) -> DataFrame:
    """Return the mean saliency per ``label`` for each ``cell_size`` x ``cell_size`` cell of the network input.

    ``examples_df`` must have an image, a ``label`` and ``copies``. Each map is reduced to its cell means in the task
    that computes it.
    """
    grid_size, remainder = divmod(INPUT_SIZE, cell_size)
    if remainder:
        raise ValueError(
            f"Cells of {cell_size} pixels do not fill an input of {INPUT_SIZE}."
        )

    def explain(image: np.ndarray, label: int) -> Iterator[tuple]:
        yield (
            _grid_sums(_compute_saliency(model, pixels.resize(image), label), grid_size)
            / cell_size**2,
        )

    grids_df = map_pictures(examples_df, explain, "grid array<double>", ["label"])
    cell_row = floor_div(F.col("cell"), grid_size).cast("int")
    cell_col = F.col("cell") % grid_size
    return (
        grids_df.select(
            "label", "copies", F.posexplode("grid").alias("cell", "saliency")
        )
        .groupBy("label", cell_row.alias("cell_row"), cell_col.alias("cell_col"))
        .agg(F.sum("copies").alias("n"), mean_of(F.col("saliency")).alias("saliency"))
    )


def occlusion_maps(
    images_df: DataFrame,
    model: PictureModel,
    patch_size: int = 32,
    batch_size: int = BATCH_SIZE,
) -> DataFrame:
    """Replace each image with its ``logits`` and ``drops``, the decrease in each class logit per masked patch.

    Only the model's outputs are required. Patches are ``patch_size`` x ``patch_size`` squares of the model input, in
    row-major order and clipped at the edges. Masking sets a patch to the mean colour, which is 0 after normalisation.
    Masked copies are generated lazily per batch, never leave the task, and are shared by all classes.
    """
    if patch_size < 1:
        raise ValueError("A patch needs at least one pixel.")
    base_batcher = outputs_of(model, batch_size)
    offsets = range(0, model.input_size, patch_size)
    patches = [
        np.s_[top : top + patch_size, left : left + patch_size]
        for top, left in product(offsets, offsets)
    ]
    batch_buffer = _MaskedBatch()
    is_builtin_model = type(model) in (OnnxModel, BackboneClassifier)

    def run_masked(requests: Sequence[tuple[np.ndarray, _Region]]) -> Iterable:
        batch = batch_buffer.show(requests)
        # User-defined models may mutate or retain their input, so pass them copies.
        return base_batcher.run(
            batch if is_builtin_model else [masked.copy("K") for masked in batch]
        )

    masked_batcher = Batcher(run_masked, base_batcher.size)

    def explain(image: np.ndarray) -> Iterator[tuple]:
        tensor = pixels.normalize(pixels.to_square(image, model.input_size), np.float32)
        # Convert once to the channels-first memory layout that models expect.
        planar_tensor = np.ascontiguousarray(pixels.channels_first(tensor)).transpose(
            1, 2, 0
        )
        baseline, *occluded = (
            masked_batcher((planar_tensor, region))
            for region in (_EMPTY_REGION, *patches)
        )
        yield baseline, DeferredResult(
            lambda: list(
                (
                    baseline.get()
                    - np.array([result.get() for result in occluded], np.float64)
                ).T
            )
        )

    return map_pictures(
        images_df, explain, "logits array<double>, drops array<array<double>>"
    )


class _MaskedBatch:
    """A reusable batch buffer. If a slot already holds the requested image, only the masked regions are rewritten."""

    def __init__(self) -> None:
        self._slots, self._shown = np.empty(0), []

    def show(self, requests: Sequence[tuple[np.ndarray, _Region]]) -> np.ndarray:
        """Return a batch of the tensors with their regions masked. The result is only valid until the next call."""
        if len(requests) > len(self._slots):
            buffer = np.empty(
                (len(requests), *pixels.channels_first(requests[0][0]).shape),
                np.float32,
            )
            self._slots, self._shown = np.moveaxis(buffer, 1, -1), [
                (None, _EMPTY_REGION)
            ] * len(requests)
        for slot, (prev_tensor, prev_region), (tensor, region) in zip(
            self._slots, self._shown, requests, strict=False
        ):
            stale_region = prev_region if prev_tensor is tensor else ...
            slot[stale_region] = tensor[stale_region]
            slot[region] = 0
        self._shown[: len(requests)] = requests
        return self._slots[: len(requests)]


def _compute_saliency(
    model: DifferentiableModel, image: np.ndarray, label: int
) -> np.ndarray:
    return np.abs(model.input_gradient(pixels.normalize(image), label)).max(axis=2)


def _grid_sums(values: np.ndarray, grid_size: int) -> np.ndarray:
    for axis, length in enumerate(values.shape):
        values = np.add.reduceat(
            values,
            (np.arange(grid_size) * length + grid_size - 1) // grid_size,
            axis=axis,
        )
    return values.ravel()
