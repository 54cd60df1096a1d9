"""Run inference with ONNX Runtime on trained models exported from any framework."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
from pyspark.sql import SparkSession

from visionframe.defaults import INPUT_SIZE
from visionframe.functions.pixels import channels_first
from visionframe.sources.filesystem import Location, read_file


@dataclass(frozen=True)
class OnnxModel:
    """A :class:`visionframe.models.classifier.PictureModel` that is also a model loader for ``score_with_model``.

    The graph takes one batch of channels-first float images, and only its first output is used. Each Python worker
    loads the file once from shared storage, so the model is not serialized into task closures. If the graph was
    exported with a fixed batch size, inputs are padded and split to match it.
    """

    uri: str
    modified_at: int
    input_size: int = INPUT_SIZE

    @classmethod
    def at(
        cls, spark: SparkSession, path: str, input_size: int = INPUT_SIZE
    ) -> OnnxModel:
        file = Location(spark, path)
        if not file.exists():
            raise FileNotFoundError(f"There is no model file {path}.")
        return cls(file.uri, file.modified_at(), input_size)

    def __call__(self) -> Callable[[np.ndarray], np.ndarray]:
        return _load_session(self.uri, self.modified_at)

    def outputs(self, tensor: np.ndarray) -> np.ndarray:
        return self.batch_outputs([tensor])[0]

    def batch_outputs(self, tensors: Sequence[np.ndarray]) -> np.ndarray:
        """Run inference on a batch. A single array with a channels-first memory layout is passed without copying."""
        batch = (
            np.moveaxis(tensors, -1, 1)
            if isinstance(tensors, np.ndarray)
            else list(map(channels_first, tensors))
        )
        return self()(np.asarray(batch, np.float32)).astype(np.float64)


@lru_cache(maxsize=16)
def _load_session(uri: str, modified_at: int) -> Callable[[np.ndarray], np.ndarray]:
    try:
        import onnxruntime
    except ImportError as error:
        raise ImportError(
            "Scoring an ONNX model needs the onnxruntime package on every node."
        ) from error

    options = onnxruntime.SessionOptions()
    # Use a single thread because Spark already runs one task per core.
    options.intra_op_num_threads = 1
    session = onnxruntime.InferenceSession(
        read_file(uri), options, providers=["CPUExecutionProvider"]
    )
    input_spec = session.get_inputs()[0]
    fixed_batch_size = (
        input_spec.shape[0]
        if input_spec.shape and isinstance(input_spec.shape[0], int)
        else None
    )

    def predict(batch: np.ndarray) -> np.ndarray:
        size = fixed_batch_size or len(batch)
        padded = (
            np.resize(batch, (-(-len(batch) // size) * size, *batch.shape[1:]))
            if len(batch) % size
            else batch
        )
        chunks = np.split(np.ascontiguousarray(padded, np.float32), len(padded) // size)
        outputs = [
            session.run(None, {input_spec.name: chunk})[0].reshape(size, -1)
            for chunk in chunks
        ]
        return np.concatenate(outputs)[: len(batch)]

    return predict
