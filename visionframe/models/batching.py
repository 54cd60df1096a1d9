"""Batched model inference for callers that process one image at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from functools import partial
from typing import Any

import numpy as np


class DeferredResult:
    """A lazy result, computed when its batch is full or ``get`` is called. Per-row steps may return one."""

    # Size estimate that stages use while the actual size of the result is unknown.
    nbytes = 4 << 10

    def __init__(self, get: Callable[[], Any]) -> None:
        self.get = get

    def then(self, callback: Callable[[Any], Any]) -> DeferredResult:
        return DeferredResult(lambda: callback(self.get()))


class Batcher:
    """Buffer up to ``size`` tensors and pass them to ``run`` as one batch."""

    def __init__(
        self, run: Callable[[Sequence[np.ndarray]], Iterable], size: int
    ) -> None:
        if size < 1:
            raise ValueError("A batch needs at least one picture.")
        self.run = run
        self.size = size
        self._tensors, self._results = [], []

    @classmethod
    def one_by_one(cls, run: Callable[[np.ndarray], Any]) -> Batcher:
        """Wrap a single-tensor function in a batcher with a batch size of 1."""
        return cls(partial(map, run), 1)

    def __call__(self, tensor: np.ndarray) -> DeferredResult:
        results, index = self._results, len(self._tensors)

        def get_result() -> Any:
            if not results:
                self._flush()
            return results[index]

        self._tensors.append(tensor)
        if len(self._tensors) == self.size:
            self._flush()
        return DeferredResult(get_result)

    def _flush(self) -> None:
        self._results.extend(self.run(self._tensors))
        if len(self._results) != len(self._tensors):
            raise ValueError(
                f"The model gave {len(self._results)} results for {len(self._tensors)} pictures."
            )
        self._tensors, self._results = [], []
