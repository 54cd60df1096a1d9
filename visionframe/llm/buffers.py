"""Arrow batches and arrays as NumPy sees them, inside tasks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa


def iter_chunks(
    batches: Iterable[pa.RecordBatch], part_bytes: int
) -> Iterator[pa.RecordBatch]:
    """The same rows in parts of about ``part_bytes``, for work that needs many times the memory of its input."""
    for batch in batches:
        rows = max(1, batch.num_rows * part_bytes // max(batch.nbytes, 1))
        for first in range(0, batch.num_rows, rows):
            yield batch.slice(first, rows)


def get_data_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string or binary array, and the offsets at which its values begin and the last one ends."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def binary_array(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """The inverse of :func:`contents_of`; nothing is copied."""
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(bounds) - 1,
        [None, pa.py_buffer(bounds), pa.py_buffer(data)],
    )


def list_array(values: pa.Array | np.ndarray, bounds: np.ndarray) -> pa.ListArray:
    """``values`` cut into lists at ``bounds``, which run from 0 to their number."""
    return pa.ListArray.from_arrays(bounds.astype(np.int32), values)


def factorize_pairs(
    left: pa.Array | np.ndarray, right: pa.Array | np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """The index of one row for each distinct pair of values, and for every row the number of its pair.

    NumPy columns hold integers whose ranges multiply to less than 2^63, and those on the right are not negative.
    """
    high, low = (
        c if isinstance(c, np.ndarray) else c.dictionary_encode().indices.to_numpy()
        for c in (left, right)
    )
    pairs = pa.array(
        high.astype(np.int64) * (int(low.max(initial=0)) + 1) + low
    ).dictionary_encode()
    kinds = pairs.indices.to_numpy().astype(np.int64)
    examples = np.empty(len(pairs.dictionary), np.int64)
    examples[kinds] = np.arange(len(kinds))
    return examples, kinds


def sum_by_group(kinds: np.ndarray, values: np.ndarray) -> np.ndarray:
    """The sum of the integers of each kind, exactly; ``np.bincount`` would add them as floats."""
    sums = np.zeros(kinds.max(initial=-1) + 1, np.int64)
    np.add.at(sums, kinds, values)
    return sums
