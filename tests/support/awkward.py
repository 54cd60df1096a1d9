"""Small tables of edge-case and malformed rows. All ids, images and logs are synthetic."""

from __future__ import annotations

import struct
import zlib
from datetime import UTC, datetime, timedelta
from functools import cache
from math import inf, nan
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from visionframe.defaults import FEATURE_WIDTHS
from visionframe.sources.tables import SCHEMAS, get_table_path

EDGE_CASE_IDS = [
    "",
    " padded ",
    'a, "b"',
    "葉_été",
    "_DSC1",
    ".hidden",
    "sub/leaf",
    "../outside",
    "a:b=c",
    "100%+%41",
    "two\nlines",
    "cr\r\nlf",
    "#q?*[x]{y}\\",
    "long" * 80,
    "\U0001f600",
    "～",
    "LEAF_1",
]
IDS = [*EDGE_CASE_IDS, *(f"leaf_{number}" for number in range(14))]
HOT_ID = "leaf_0"
RUNS = ["densenet_a", "densenet_b", "plain", "007", "odd/run: é=1% ", ""]
INVALID_LOGITS = [
    None,
    [],
    [1.0, 2.0, 3.0],
    [0.0] * 5,
    [None, 1.0, 2.0, 3.0],
    [nan, 0.0, 0.0, 0.0],
    [-inf, 0.0] * 2,
]
EDGE_CASE_LOGITS = [
    [1000.0, -1000.0, 0.0, 0.0],
    [0.0, -0.0, 0.0, -0.0],
    [-0.0, 0.0, -1.0, 0.0],
    [2.0] * 4,
]

_SIZES = [(1, 1), (2, 9), (9, 2), (5, 5), (8, 6), (13, 20), (1, 3)]


def at(minutes: float) -> datetime:
    return datetime(2025, 1, 1, tzinfo=UTC) + timedelta(minutes=minutes)


def encode_png(pixels: np.ndarray) -> bytes:
    """Encode a height x width x channels array of greyscale, RGB or RGBA bytes as a PNG."""

    def encode_chunk(chunk_type: bytes, data: bytes) -> bytes:
        return (
            struct.pack(">I", len(data))
            + chunk_type
            + data
            + struct.pack(">I", zlib.crc32(chunk_type + data))
        )

    height, width, channels = pixels.shape
    header = struct.pack(
        ">IIBBBBB", width, height, 8, {1: 0, 3: 2, 4: 6}[channels], 0, 0, 0
    )
    compressed = zlib.compress(b"".join(b"\0" + row.tobytes() for row in pixels))
    return (
        b"\x89PNG\r\n\x1a\n"
        + encode_chunk(b"IHDR", header)
        + encode_chunk(b"IDAT", compressed)
        + encode_chunk(b"IEND", b"")
    )


@cache
def photo_samples() -> dict[str, np.ndarray]:
    """Return the pixel array of each decodable photo, keyed by image id."""
    rng = np.random.default_rng(1)
    shapes = {
        image_id: (*_SIZES[index % 7], (3, 3, 1, 4)[index % 4])
        for index, image_id in enumerate(IDS)
    }
    shapes["leaf_3"] = (230, 260, 3)
    return {
        image_id: rng.integers(0, 256, shape, np.uint8)
        for image_id, shape in shapes.items()
    }


def rgb_photos() -> dict[str, np.ndarray]:
    return {
        key: image.repeat(3, 2) if image.shape[2] == 1 else image[:, :, :3]
        for key, image in photo_samples().items()
    }


def write_table(folder: Path, name: str, rows: list[tuple]) -> None:
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
    table = pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )
    pq.write_table(table, get_table_path(str(folder), name))


def write_tables(folder: Path) -> None:
    for name in SCHEMAS:
        write_table(folder, name, build_rows(name))


def build_rows(name: str) -> list[tuple]:
    return _BUILDERS[name](np.random.default_rng(len(name)))


def _build_train_manifest(rng: np.random.Generator) -> list[tuple]:
    ids = [
        *IDS,
        *[HOT_ID] * 70,
        *IDS[10:],
        None,
        None,
        "missing",
        "empty",
        "text",
        "cut",
        "short",
        "failed",
        "leaf_1 ",
    ]
    edge_cases = [
        (0, 0, 0, 0),
        (0, 1, 1, 0),
        (None, None, 1, None),
        (-1, 0, 0, 0),
        (1, 0, 2, 0),
        (None,) * 4,
        (1, 1, -1, 0),
    ]
    labels = [
        (
            edge_cases[index // 9 % 7]
            if index % 9 == 8
            else np.eye(4, dtype=int)[index % 4]
        )
        for index in range(len(ids))
    ]
    line_numbers = rng.permutation(len(ids)) * 3 - 5
    return [
        (line_no, image_id, *label)
        for line_no, image_id, label in zip(line_numbers, ids, labels, strict=True)
    ]


def _build_test_manifest(rng: np.random.Generator) -> list[tuple]:
    ids = [
        *EDGE_CASE_IDS,
        "leaf_2",
        "leaf_2",
        "leaf_3",
        None,
        "missing",
        "empty",
        "text",
    ]
    return list(zip(rng.permutation(len(ids)) * 70_000, ids, strict=True))


def _build_image_files(rng: np.random.Generator) -> list[tuple]:
    contents = {
        f"images/{image_id}.jpg": encode_png(pixels)
        for image_id, pixels in photo_samples().items()
    }
    valid_png = contents[f"images/{HOT_ID}.jpg"]
    contents |= {
        "images/empty.jpg": b"",
        "images/text.jpg": b"<html>gone</html>",
        "images/cut.jpg": valid_png[:20],
    }
    contents |= dict.fromkeys(
        ["images/missing.jpg.bak", "images/missing.JPG", "other/missing.jpg"], valid_png
    )
    return [
        (path, at(index % 3 + 1e-7), content)
        for index, (path, content) in enumerate(contents.items())
    ]


def _build_leaf_images(rng: np.random.Generator) -> list[tuple]:
    shapes = {
        image_id: (*_SIZES[index % 7], (3, 1, 4)[index % 3])
        for index, image_id in enumerate(IDS[:-3])
    }
    shapes |= {"leaf_4": (226, 300, 3), "unlisted": (224, 224, 3)}
    rows = [
        (image_id, *shape, rng.integers(0, 256, shape, np.uint8).tobytes())
        for image_id, shape in shapes.items()
    ]
    rows += [
        ("flat", 4, 7, 3, bytes([10, 100, 200]) * 28),
        ("short", 2, 2, 3, bytes(11)),
        ("failed", -1, -1, -1, b""),
        ("negative", -2, -2, 1, bytes(4)),
        ("two channels", 2, 2, 2, bytes(8)),
        ("overflowing", 65536, 65536, 4, b""),
        (IDS[-3], None, 3, 3, bytes(9)),
        ("no pixels", 1, 1, 1, None),
    ]
    return [(image_id, at(1 + 1e-7), *image_fields) for image_id, *image_fields in rows]


def _build_leaf_tensors(rng: np.random.Generator) -> list[tuple]:
    rows = [
        (f"t{height}x{width}", [3, height, width], rng.normal(0, 2, 3 * height * width))
        for height, width in _SIZES
    ]
    return [
        *((image_id, shape, values.tolist()) for image_id, shape, values in rows),
        ("glaring", [3, 2, 2], [9.0] * 12),
        ("no values", [3, 1, 1], None),
        ("no shape", None, [0.0] * 3),
        ("null size", [3, None, 1], [0.0] * 3),
        ("flat shape", [3], [0.0] * 3),
        ("one plane", [1, 1, 3], [0.0] * 3),
        ("negative", [3, -1, -1], [0.0] * 3),
        ("short", [3, 1, 2], [0.0] * 5),
        ("nan", [3, 1, 1], [0.0, nan, 0.0]),
        ("null", [3, 1, 1], [0.0, None, 0.0]),
    ]


def _build_leaf_features(rng: np.random.Generator) -> list[tuple]:
    rows = []
    for model, width in FEATURE_WIDTHS.items():
        vectors = [
            (rng.random(width) + (np.arange(width) % 4 == index % 4)).tolist()
            for index in range(len(IDS))
        ]
        vectors[2:8] = [
            None,
            [],
            [1.0] * (width + 1),
            *([invalid] + [1.0] * (width - 1) for invalid in (None, nan, inf)),
        ]
        rows += [
            (image_id, model, vector)
            for image_id, vector in zip(IDS, vectors, strict=True)
        ]
    return [*rows, *rows[::3], (HOT_ID, "DenseNet", [0.0] * 48)]


def _build_checkpoints(rng: np.random.Generator) -> list[tuple]:
    rows = []
    for index, (model, width) in enumerate(FEATURE_WIDTHS.items()):
        filters = 2 + index % 2
        shapes = {
            "conv.weight": [filters, 3, 5, 5],
            "conv.bias": [filters],
            "fc.weight": [4, filters],
            "fc.bias": [4],
        }
        for epoch in (9, 19, 29):
            for param, shape in (
                shapes | {"head.weight": [4, width], "head.bias": [4]}
            ).items():
                rows.append(
                    (model, epoch, param, shape, rng.normal(0, 0.3, shape).ravel())
                )
    return rows


def _random_logits(
    rng: np.random.Generator, edge_case_rate: float
) -> list[float] | None:
    edge_cases = INVALID_LOGITS + EDGE_CASE_LOGITS
    return (
        edge_cases[rng.integers(len(edge_cases))]
        if rng.random() < edge_case_rate
        else (rng.integers(-40, 40, 4) / 16).tolist()
    )


def _build_epoch_scores(rng: np.random.Generator) -> list[tuple]:
    labels = [0, 1, 2, 3] * 4 + [None, -1, 4]
    ids = [*IDS, None]
    rows = [
        (
            run,
            split,
            epoch,
            ids[rng.integers(len(ids))],
            labels[rng.integers(len(labels))],
            _random_logits(rng, 0.3),
        )
        for run in RUNS[:5]
        for split in ("train", "valid")
        for epoch in range(3)
        for _ in range(600 if (run, split, epoch) == (RUNS[0], "valid", 2) else 25)
    ]
    rows += [
        ("all tied", "valid", epoch, IDS[i], i % 4, [1.0] * 4)
        for epoch in (0, 1)
        for i in range(len(EDGE_CASE_IDS))
    ]
    rows += [
        ("one class", "valid", 0, "a", 2, [0.0, 1.0, 0.0, 0.0]),
        ("all broken", "valid", 0, "a", 1, None),
    ]
    rows += [
        ("healed", "valid", 0, "a", 1, EDGE_CASE_LOGITS[0]),
        ("healed", "valid", 1, "a", 0, EDGE_CASE_LOGITS[0]),
    ]
    return [(*row, at(0)) for row in rows + rows[::7]]


def _build_view_scores(rng: np.random.Generator) -> list[tuple]:
    keys = [
        (model, image_id, view)
        for model in FEATURE_WIDTHS
        for image_id in IDS[:-1]
        for view in range(5)
    ]
    keys += [
        ("resnet", IDS[-1], 7),
        ("densenet", HOT_ID, -1),
        ("lone model", "unlisted", 0),
    ]
    rows = [(*key, _random_logits(rng, 0.05), at(0)) for key in keys]
    rows += [
        (*key, _random_logits(rng, 0.5), at(rng.choice([-1, 1]).item()))
        for key in keys[::11]
    ]
    return [*rows, *rows[::5], ("only broken", HOT_ID, 0, None, at(0))]


def _build_run_history(rng: np.random.Generator) -> list[tuple]:
    values = [0.25, 0.5, 0.5, 0.75, 1 / 3, 1e-9, 0.0, -0.0, None, nan, inf]
    metric_sets = (
        ["Combined ROC_AUC", "Rust ROC_AUC", "F1 Macro"],
        ["F1 Micro", "loss"],
    )
    keys = [
        (run, split, epoch, metric)
        for index, run in enumerate(RUNS)
        for split in ("train", "valid", "Valid")
        for epoch in (-1, *range(40 if index == 0 else 11), 2**31 - 2)
        for metric in ("Accuracy", "Loss", *metric_sets[index % 2])
        if rng.random() < 0.85
    ]
    rows = [
        (*key, values[rng.integers(len(values))], at(minute))
        for minute in range(3)
        for key in keys[:: 1 + 3 * minute]
    ]
    rows += [
        ("retracted", "valid", 0, "Combined ROC_AUC", value, at(minute))
        for minute, value in enumerate((0.9, nan))
    ]
    return [*rows, *rows[::6], ("other metric", "valid", 9, "Odd ROC_AUC", 0.5, at(0))]


def _build_train_steps(rng: np.random.Generator) -> list[tuple]:
    batch_sizes = [16, 16, 16, 3, 0, -1, None]
    values = [0.5, 1.25, 1 / 3, 1e-7, 0.1, None, nan, inf]
    rows = [
        (
            run,
            step * 9_000,
            step // (5 + minute),
            rng.choice(batch_sizes),
            *rng.choice(values, 2),
            at(minute),
        )
        for index, run in enumerate(RUNS)
        for minute in range(2)
        for step in range(0, 90 if index == 0 else 14, 1 + 2 * minute)
    ]
    return [
        *rows,
        *rows[::4],
        ("moved", 0, 0, 16, 1.0, None, at(0)),
        ("moved", 0, 1, 16, 2.0, nan, at(1)),
    ]


def _build_csv_files(rng: np.random.Generator) -> list[tuple]:
    """Build deliberately malformed CSV files."""
    header = "image_id,healthy,multiple_diseases,rust,scab"
    files = {
        "deliveries/a/train.csv": f'{header}\r\nx,1,0,0,0\r\n\r\n"a, ""b""",0,"1",0,0\r\n{header}\r\n é ,0,0,0,0',
        "deliveries/b/train.csv": 'scab,note,rust,healthy,multiple_diseases,image_id,rust\n1,"wet, cold",0,0,0,y,no\n',
        "deliveries/_c/train.csv": f'{header}\n"open,1,0,0,0\nx,1,0,0\nx,1,0,0,0,\n,1,0,0,0\n"",1,0,0,0\nx,yes,0,0,0\n',
        "deliveries/d/train.csv": "image_id,healthy,rust,scab\nx,1,0,0\n",
        "deliveries/a/test.csv": 'image_id\n \nx\nx\n"x"y\na\rb\n',
        "deliveries/b/test.csv": "\nimage_id\nx\n",
        "deliveries/c/test.csv": "image_id",
        "deliveries/d/test.csv": "",
        "deliveries/d/test.csv.bak": "image_id\nx\n",
        "results/densenet_a_train_results.csv": (
            'Epoch,Accuracy,Loss,Accuracy\n0,0.5,nan,9\n1,.5,1e999,9\n00,"1e-3",,9\n'
        ),
        "results/x/y/densenet_a_train_results_plain.csv": (
            "Epoch,Loss\r\n3,+2.\r\nEpoch,Loss\r\n-1,1\r\n4\r\n5, 1\r\n6,1d"
        ),
        "results/new_run_valid_results.csv": '"Epoch","a, b",\n1234567890,1,1\n7,inf,0x10\n',
        "results/plain_valid_results.csv": "Epoch,Loss\n0,0.125\n",
        "results/z/plain_valid_results_empty.csv": "Epoch,Loss\n",
        "results/plain_train_results.csv": "epoch,Loss\n0,1\n",
        "results/plain_train_results_l2.csv": "Epoch,Loss\n0,1\n",
        "elsewhere/plain_train_results.csv": "Epoch,Loss\n0,1\n",
    }
    return [(path, at("empty" in path), content) for path, content in files.items()]


_BUILDERS = {
    "train_manifest": _build_train_manifest,
    "test_manifest": _build_test_manifest,
    "image_files": _build_image_files,
    "csv_files": _build_csv_files,
    "leaf_images": _build_leaf_images,
    "leaf_tensors": _build_leaf_tensors,
    "leaf_features": _build_leaf_features,
    "checkpoints": _build_checkpoints,
    "epoch_scores": _build_epoch_scores,
    "view_scores": _build_view_scores,
    "run_history": _build_run_history,
    "train_steps": _build_train_steps,
}
