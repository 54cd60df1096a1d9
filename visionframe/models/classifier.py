"""The model interface for scoring, and classifiers built from a custom frozen backbone and a linear head."""

from __future__ import annotations

import json
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from typing import ClassVar, Protocol

import numpy as np
from pyspark.sql import SparkSession

from visionframe.defaults import BATCH_SIZE, INPUT_SIZE
from visionframe.models.batching import Batcher
from visionframe.models.linear import LinearHead
from visionframe.models.onnx import OnnxModel
from visionframe.sources.filesystem import Location, read_file
from visionframe.sources.versions import VersionedFolder

_BACKBONE_FILE = "backbone.onnx"
_HEAD_FILE = "classifier.json"


class PictureModel(Protocol):
    """Interface for image models: a checkpointed network, an ONNX model, a saved classifier or any picklable model.

    If the model also defines ``batch_outputs`` (a list of images in, one row per image out), jobs use it on batches.
    """

    @property
    def input_size(self) -> int:
        """The side length of the square that images are resized to."""

    def outputs(self, tensor: np.ndarray) -> np.ndarray:
        """Return the logits (or features, for a backbone) of one normalised height x width x 3 image."""


@dataclass(frozen=True, eq=False)
class BackboneClassifier:
    """A frozen ONNX backbone with a trainable linear head."""

    backbone: OnnxModel
    head: LinearHead
    frozen: ClassVar[bool] = True

    @property
    def input_size(self) -> int:
        return self.backbone.input_size

    @property
    def parameters(self) -> np.ndarray:
        return self.head.parameters

    def with_parameters(self, parameters: np.ndarray) -> BackboneClassifier:
        return replace(self, head=self.head.with_parameters(parameters))

    def to_params(self) -> dict[str, np.ndarray]:
        return {"head.weight": self.head.weight, "head.bias": self.head.bias}

    def with_params(self, params: Mapping[str, np.ndarray]) -> BackboneClassifier:
        return replace(
            self, head=LinearHead(params["head.weight"], params["head.bias"])
        )

    def features(self, tensor: np.ndarray) -> np.ndarray:
        return self.backbone.outputs(tensor)

    def outputs(self, tensor: np.ndarray) -> np.ndarray:
        return self.head.logits(self.features(tensor))

    def batch_outputs(self, tensors: Sequence[np.ndarray]) -> np.ndarray:
        return self.head.logits(self.backbone.batch_outputs(tensors))

    @staticmethod
    def together(classifiers: Sequence[BackboneClassifier]) -> Batcher:
        """Return a batcher that extracts image features for every classifier, running each distinct backbone once."""

        def extract_features(
            tensors: Sequence[np.ndarray],
        ) -> Iterator[tuple[np.ndarray, ...]]:
            backbones = [classifier.backbone for classifier in classifiers]
            features_by_backbone = {
                backbone: backbone.batch_outputs(tensors) for backbone in set(backbones)
            }
            return zip(*map(features_by_backbone.get, backbones), strict=True)

        return Batcher(extract_features, BATCH_SIZE)

    def save(self, spark: SparkSession, folder: str) -> None:
        """Write the head and a copy of the backbone to a new, self-contained folder for :func:`load_picture_model`."""
        head = {
            "input_size": self.input_size,
            "weight": self.head.weight.tolist(),
            "bias": self.head.bias.tolist(),
        }
        Location(spark, f"{folder}/{_BACKBONE_FILE}").write(
            read_file(self.backbone.uri)
        )
        Location(spark, f"{folder}/{_HEAD_FILE}").write(json.dumps(head).encode())


def load_picture_model(
    spark: SparkSession, path: str, input_size: int | None = None
) -> PictureModel:
    """Load an ONNX file, a saved classifier, or the latest classifier in a versioned folder.

    For a classifier, ``input_size`` defaults to the size it was saved with.
    """
    if not Location(spark, path).is_folder():
        return OnnxModel.at(spark, path, input_size or INPUT_SIZE)
    if not Location(spark, f"{path}/{_HEAD_FILE}").exists():
        path = VersionedFolder(spark, path).current()
    head = json.loads(read_file(Location(spark, f"{path}/{_HEAD_FILE}").uri))
    backbone = OnnxModel.at(
        spark, f"{path}/{_BACKBONE_FILE}", input_size or head["input_size"]
    )
    return BackboneClassifier(
        backbone, LinearHead(np.array(head["weight"]), np.array(head["bias"]))
    )


def outputs_of(model: PictureModel, batch_size: int = BATCH_SIZE) -> Batcher:
    """Return a batcher for the model's outputs, using batch inference if the model supports it."""
    if hasattr(model, "batch_outputs"):
        return Batcher(model.batch_outputs, batch_size)
    return Batcher.one_by_one(model.outputs)


def features_of(network: PictureModel, batch_size: int = BATCH_SIZE) -> Batcher:
    """Like :func:`outputs_of`, but for the input features of a checkpointed network's or saved classifier's head."""
    if isinstance(network, BackboneClassifier):
        return outputs_of(network.backbone, batch_size)
    return Batcher.one_by_one(network.features)


def get_output_width(model: PictureModel) -> int:
    """Return the number of outputs per image, from ``n_classes`` if available or by running on a dummy input."""
    dummy_input = np.zeros((model.input_size, model.input_size, 3), np.float32)
    return getattr(model, "n_classes", None) or len(model.outputs(dummy_input))


def validate_output_widths(models: Mapping[str, PictureModel], n_classes: int) -> None:
    """Raise ``ValueError`` before any job starts if a model does not output one logit per class."""
    for name, model in models.items():
        if (width := get_output_width(model)) != n_classes:
            raise ValueError(
                f"The model {name} gives {width} values instead of {n_classes} logits."
            )
