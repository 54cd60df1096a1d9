"""Unoptimized reference implementations, written from their definitions and sharing no code with the library."""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping

import numpy as np
import pyarrow.parquet as pq

CLASSES = ["healthy", "multiple_diseases", "rust", "scab"]
MEANS = np.array([0.485, 0.456, 0.406])
STDS = np.array([0.229, 0.224, 0.225])

Params = Mapping[str, np.ndarray]


def table(tables_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{tables_dir}/{name}.parquet").to_pylist()


def lines(tables_dir: str) -> list[tuple[int, str | None, int]]:
    """Return (line number, image id, label) for each train manifest row, sorted by line number."""
    rows = table(tables_dir, "train_manifest")
    return sorted(
        (
            row["line_no"],
            row["image_id"],
            int(np.argmax([row[c] or 0 for c in CLASSES])),
        )
        for row in rows
    )


def pictures(tables_dir: str) -> dict[str, np.ndarray]:
    images = {}
    for row in table(tables_dir, "leaf_images"):
        shape = (row["height"] or 0, row["width"] or 0, row["n_channels"] or 0)
        if (
            min(shape) > 0
            and shape[2] in (1, 3, 4)
            and len(row["pixels"] or b"") == math.prod(shape)
        ):
            pixels = np.array(list(row["pixels"]), np.uint8).reshape(shape)
            images[row["image_id"]] = pixels[
                :, :, [0, 0, 0] if shape[2] == 1 else [2, 1, 0]
            ]
    return images


def is_finite_vector(values: list | None, length: int) -> bool:
    return (
        values is not None
        and len(values) == length
        and all(v is not None and math.isfinite(v) for v in values)
    )


def load_tensors(tables_dir: str) -> dict[str, np.ndarray]:
    return {
        row["image_id"]: np.reshape(row["vals"], row["shape"])
        for row in table(tables_dir, "leaf_tensors")
        if is_finite_vector(row["shape"], 3)
        and row["shape"][0] == 3
        and min(row["shape"]) > 0
        if is_finite_vector(row["vals"], math.prod(row["shape"]))
    }


def vectors(tables_dir: str, model: str, width: int) -> dict[str, list[float]]:
    rows = table(tables_dir, "leaf_features")
    return {
        r["image_id"]: r["features"]
        for r in rows
        if r["model"] == model and is_finite_vector(r["features"], width)
    }


def load_params(tables_dir: str, model: str, epoch: int) -> dict[str, np.ndarray]:
    rows = (
        row
        for row in table(tables_dir, "checkpoints")
        if (row["model"], row["epoch"]) == (model, epoch)
    )
    return {row["param"]: np.reshape(row["vals"], row["shape"]) for row in rows}


def row_to_image(row: Mapping) -> np.ndarray:
    return np.frombuffer(row["rgb"], np.uint8).reshape(row["height"], row["width"], 3)


def normalize_image(image: np.ndarray) -> np.ndarray:
    """Normalize each channel and return a channels-first (CHW) array."""
    return np.stack(
        [
            (image[:, :, channel] / 255 - MEANS[channel]) / STDS[channel]
            for channel in range(3)
        ]
    )


def nearest(image: np.ndarray, size: int = 224) -> np.ndarray:
    rows, columns = (
        [math.floor((i + 0.5) * side / size) for i in range(size)]
        for side in image.shape[:2]
    )
    return image[np.ix_(rows, columns)]


def triangle(x: float) -> float:
    return max(0.0, 1 - abs(x))


def cubic(x: float, a: float = -0.5) -> float:
    x = abs(x)
    if x <= 1:
        return (a + 2) * x**3 - (a + 3) * x**2 + 1
    return a * x**3 - 5 * a * x**2 + 8 * a * x - 4 * a if x < 2 else 0.0


def resample_axis(
    image: np.ndarray, axis: int, new_size: int, kernel: Callable[[float], float]
) -> np.ndarray:
    old_size = image.shape[axis]
    scale, slices = old_size / new_size, []
    for i in range(new_size):
        weights = {
            j: w
            for j in range(old_size)
            if (w := kernel((j + 0.5 - (i + 0.5) * scale) / max(scale, 1)))
        }
        slices.append(
            sum(w * image.take(j, axis) for j, w in weights.items())
            / sum(weights.values())
        )
    return np.stack(slices, axis)


def resize_shorter_side(image: np.ndarray) -> np.ndarray:
    height, width = (224 * side // min(image.shape[:2]) for side in image.shape[:2])
    return resample_axis(resample_axis(image, 0, height, triangle), 1, width, triangle)


def reflect_index(index: int, side: int, repeat_edge: bool) -> int:
    while side > 1 and not 0 <= index < side:
        index = (
            -index - repeat_edge if index < 0 else 2 * side - 2 - index + repeat_edge
        )
    return index if side > 1 else 0


def box(image: np.ndarray) -> np.ndarray:
    height, width = image.shape[:2]
    total = np.zeros(image.shape)
    for dy, dx in np.ndindex(6, 6):
        rows = [reflect_index(r + dy - 3, height, False) for r in range(height)]
        total += image[
            np.ix_(
                rows, [reflect_index(c + dx - 3, width, False) for c in range(width)]
            )
        ]
    return np.minimum(np.round(total / 25), 255)


def rotated(image: np.ndarray) -> np.ndarray:
    height, width = image.shape[:2]
    cos = math.cos(math.radians(25))
    sin = math.sin(math.radians(25))
    cx = width // 2
    cy = height // 2
    result = np.zeros(image.shape)
    for r, c in np.ndindex(height, width):
        x = cx + (c - cx) * cos - (r - cy) * sin
        y = cy + (c - cx) * sin + (r - cy) * cos
        for row in (math.floor(y), math.floor(y) + 1):
            for column in (math.floor(x), math.floor(x) + 1):
                if 0 <= row < height and 0 <= column < width:
                    result[r, c] += (
                        triangle(y - row) * triangle(x - column) * image[row, column]
                    )
    return result


def view(image: np.ndarray, angle: float, hflip: bool, vflip: bool) -> np.ndarray:
    height, width = image.shape[:2]
    r, c = np.indices((height, width))
    x = c + 0.5 - width / 2
    y = r + 0.5 - height / 2
    a = math.radians(angle)
    column = np.floor(width / 2 + x * math.cos(a) - y * math.sin(a)).astype(int)
    row = np.floor(height / 2 + x * math.sin(a) + y * math.cos(a)).astype(int)
    in_bounds = (row >= 0) & (row < height) & (column >= 0) & (column < width)
    result = np.zeros_like(image)
    result[in_bounds] = image[row[in_bounds], column[in_bounds]]
    return result[:: -1 if vflip else 1, :: -1 if hflip else 1]


def augment_image(image: np.ndarray, params: Mapping) -> np.ndarray:
    """Apply the sampled augmentation parameters without rounding the result."""
    if params["angle"] is None:
        return image
    pixels = view(image, params["angle"], params["hflip"], params["vflip"]).astype(
        float
    )
    if params["brightness"] is not None:
        for apply_brightness in (
            params["brightness_first"],
            not params["brightness_first"],
        ):
            mean_luma = np.mean(pixels @ [0.299, 0.587, 0.114])
            adjusted = (
                pixels * params["brightness"]
                if apply_brightness
                else mean_luma + params["contrast"] * (pixels - mean_luma)
            )
            pixels = np.clip(adjusted, 0, 255)
    return pixels


def _conv_slices(tensor: np.ndarray) -> list[tuple[int, int, tuple]]:
    height, width = tensor.shape[1:]
    return [
        (u, v, np.s_[:, u : u + height : 4, v : v + width : 4])
        for u, v in np.ndindex(5, 5)
    ]


def _pad_planes(tensor: np.ndarray) -> np.ndarray:
    return np.pad(tensor, [(0, 0), (2, 2), (2, 2)])


def maps(weights: Params, tensor: np.ndarray) -> np.ndarray:
    padded = _pad_planes(tensor)
    sums = sum(
        np.tensordot(weights["conv.weight"][:, :, u, v], padded[index], 1)
        for u, v, index in _conv_slices(tensor)
    )
    return sums + weights["conv.bias"][:, None, None]


def logits(weights: Params, tensor: np.ndarray) -> np.ndarray:
    return (
        weights["fc.weight"] @ np.maximum(maps(weights, tensor), 0).mean(axis=(1, 2))
        + weights["fc.bias"]
    )


def saliency(weights: Params, tensor: np.ndarray, label: int) -> np.ndarray:
    relu_mask = maps(weights, tensor) > 0
    upstream_grad = (
        relu_mask * weights["fc.weight"][label][:, None, None] / relu_mask[0].size
    )
    gradient = _pad_planes(np.zeros(tensor.shape))
    for u, v, index in _conv_slices(tensor):
        gradient[index] += np.tensordot(
            weights["conv.weight"][:, :, u, v].T, upstream_grad, 1
        )
    return np.abs(gradient[:, 2:-2, 2:-2]).max(axis=0)


def softmax(scores: np.ndarray) -> np.ndarray:
    exp_scores = np.exp(scores - np.max(scores, axis=-1, keepdims=True))
    return exp_scores / exp_scores.sum(axis=-1, keepdims=True)


def cross_entropy_losses(
    scores: np.ndarray, labels: np.ndarray, smoothing: float = 0.0
) -> np.ndarray:
    neg_log_probs = np.logaddexp.reduce(scores, axis=1, keepdims=True) - scores
    return (1 - smoothing) * neg_log_probs[
        np.arange(len(labels)), labels
    ] + smoothing * neg_log_probs.mean(axis=1)


def auc(scores: np.ndarray, is_positive: np.ndarray) -> float | None:
    """Compute ROC AUC by comparing every positive-negative pair."""
    differences = scores[is_positive][:, None] - scores[~is_positive]
    return float(np.mean(np.sign(differences) + 1) / 2) if differences.size else None


def head_gradient(
    weights: np.ndarray, inputs: np.ndarray, labels: np.ndarray, smoothing: float
) -> np.ndarray:
    """Return the mean cross-entropy gradient. The last weight column is the bias; the last input column must be 1."""
    targets = np.full((len(labels), len(weights)), smoothing / len(weights))
    targets[np.arange(len(labels)), labels] += 1 - smoothing
    return (softmax(inputs @ weights.T) - targets).T @ inputs / len(labels)
