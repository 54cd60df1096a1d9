"""Augmentation pipelines, defined as an ordered list of built-in or user-defined steps for each split.

Steps do not generate random numbers. Each declares the random parameters it needs, and Spark derives them from the
row's keys and passes them to the step's function as keyword arguments. Reruns and retries are therefore deterministic,
and every augmented image can be reproduced from the ``draw`` (the sampled parameters) stored with it::

    def darken(image, factor):
        return image * factor

    Augmentation(train=[HFLIP, RandomStep(darken, factor=Uniform(0.5, 1.0))], test=[HFLIP])
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import Any, ClassVar

import numpy as np
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

from visionframe.defaults import SEED
from visionframe.functions import pixels
from visionframe.functions.draws import uniform

SPLITS = ("train", "valid", "test")


@dataclass(frozen=True)
class Uniform:
    """Continuous uniform distribution from ``low`` to ``high``."""

    low: float
    high: float
    kind: ClassVar[str] = "double"

    def at(self, quantile: Column) -> Column:
        return quantile * (self.high - self.low) + self.low


@dataclass(frozen=True)
class UniformInt:
    """Discrete uniform distribution from ``low`` to ``high``, inclusive."""

    low: int
    high: int
    kind: ClassVar[str] = "int"

    def at(self, quantile: Column) -> Column:
        return F.floor(quantile * (self.high - self.low + 1)) + self.low


@dataclass(frozen=True)
class Bernoulli:
    """Boolean distribution that is true with the given probability."""

    probability: float = 0.5
    kind: ClassVar[str] = "boolean"

    def at(self, quantile: Column) -> Column:
        return quantile < self.probability


Distribution = Uniform | UniformInt | Bernoulli


class RandomStep:
    """An augmentation step that calls ``apply(image, **params)`` with one sample from each of ``draws``, if any.

    ``apply`` receives a height x width x 3 uint8 array, which it must not mutate. It returns pixel values from 0 to 255
    and may change the size and dtype.
    """

    def __init__(
        self, apply: Callable[..., np.ndarray], /, **draws: Distribution
    ) -> None:
        self.apply = apply
        self.draws = draws

    def __repr__(self) -> str:
        """Return a repr that is stable across processes, so that a resumed training run recognises its checkpoints."""
        code = getattr(self.apply, "__code__", None)
        digest = hashlib.sha256(
            cloudpickle.dumps((self.apply, code and (code.co_code, code.co_consts)))
        )
        return f"RandomStep({digest.hexdigest()[:16]}, {self.draws})"


HFLIP = RandomStep(pixels.flipped, hflip=Bernoulli())
VFLIP = RandomStep(pixels.flipped, vflip=Bernoulli())
ROTATE = RandomStep(pixels.turn_and_flip, angle=Uniform(-25.0, 25.0))
# Combines ROTATE, HFLIP and VFLIP in a single pass over the pixels.
ROTATE_AND_FLIP = RandomStep(
    pixels.turn_and_flip, **ROTATE.draws, **HFLIP.draws, **VFLIP.draws
)
COLOR_JITTER = RandomStep(
    pixels.recolour,
    brightness=Uniform(0.0, 1.25),
    contrast=Uniform(0.75, 1.25),
    brightness_first=Bernoulli(),
)


@dataclass(frozen=True)
class Augmentation:
    """Augmentation steps for each split. Within a split, parameters with the same name share one sampled value.

    Parameters are resampled for each training epoch and each test view. Validation samples once, so that epochs are
    comparable.
    """

    train: Sequence[RandomStep] = (ROTATE_AND_FLIP, COLOR_JITTER)
    valid: Sequence[RandomStep] = ()
    test: Sequence[RandomStep] = (ROTATE_AND_FLIP,)

    def drawn(self, *splits: str) -> dict[str, Distribution]:
        """Return the distribution of each random parameter used by the given splits."""
        return {
            name: dist
            for split in splits
            for step in getattr(self, split)
            for name, dist in step.draws.items()
        }

    @property
    def draw_type(self) -> str:
        """The DDL struct type of a draw, with one field per random parameter across all splits."""
        return "struct<{}>".format(
            ", ".join(f"`{name}`: {dist.kind}" for name, dist in self._fields.items())
        )

    def draw(self, split: str, *keys: Column, seed: int = SEED) -> Column:
        """Sample the split's parameters independently for each combination of keys. Unused fields are null."""
        samples = {
            name: dist.at(uniform(f"{split} {name}", *keys, seed=seed))
            for name, dist in self.drawn(split).items()
        }
        return F.struct(
            *(samples.get(name, F.lit(None)) for name in self._fields)
        ).cast(self.draw_type)

    def draws(
        self, split: str, key_col: str, passes: Sequence[int], seed: int = SEED
    ) -> Column:
        """Return an array with one draw for each epoch or view number in ``passes``."""
        return F.transform(
            F.lit(list(passes)),
            lambda pass_no: self.draw(split, F.col(key_col), pass_no, seed=seed),
        )

    def apply(
        self, split: str, image: np.ndarray, draw: Mapping[str, Any]
    ) -> np.ndarray:
        """Apply the split's steps, rounding to uint8 after each, then resize back to the original size."""
        size = image.shape[:2]
        for step in getattr(self, split):
            image = step.apply(image, **{name: draw[name] for name in step.draws})
            image = image if image.dtype == np.uint8 else pixels.to_pixel_values(image)
        return pixels.resize(image, size)

    def tensor(
        self, split: str, image: np.ndarray, draw: Mapping[str, Any]
    ) -> np.ndarray:
        """Augment and normalise. float32 halves network runtime, and its error is negligible next to augmentation."""
        return pixels.normalize(self.apply(split, image, draw), np.float32)

    @property
    def _fields(self) -> dict[str, Distribution]:
        # Parquet cannot store an empty struct.
        return self.drawn(*SPLITS) or {"no_draw": Bernoulli()}


STANDARD_AUGMENTATION = Augmentation()
