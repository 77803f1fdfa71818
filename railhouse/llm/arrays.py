"""Helpers for ragged arrays within a task, stored as a flat values array plus row offsets."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.typing import DTypeLike
from pyspark.sql import Column
from pyspark.sql import functions as F

# Intermediate arrays are many times larger than their input. This size keeps them in CPU cache.
_CHUNK_BYTES = 2**20

ArrayFunction = Callable[[pa.Array], pa.Array]


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to unsigned 64-bit values."""
    values = values ^ (values >> 30)
    values *= 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    values ^= values >> 31
    return values


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Return the start offset of each row, followed by the end offset of the last row."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=offsets[1:])
    return offsets


def get_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def get_element_positions(offsets: np.ndarray) -> np.ndarray:
    """Return the zero-based position of each element within its row."""
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], np.diff(offsets))


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each row of integers or booleans, returning 0 for empty rows."""
    return np.diff(np.insert(np.cumsum(values), 0, 0)[offsets])


def from_binary(
    array: pa.Array, dtype: DTypeLike = np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat values and offsets of a binary or string array, treating nulls as empty."""
    array = array.cast(pa.large_binary()).fill_null(b"")
    _, offsets_buffer, data_buffer = array.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        array.offset : array.offset + len(array) + 1
    ]
    values = np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]].view(
        dtype
    )
    return values, (offsets - offsets[0]) // values.itemsize


def to_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from the raw bytes of each row's values."""
    buffers = [None, pa.py_buffer(offsets * values.itemsize), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def to_lists(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))


def iter_chunks(array: pa.Array) -> Iterator[slice]:
    """Yield slices that split a binary or string array into chunks of about 1 MiB of whole rows."""
    row_offsets = lengths_to_offsets(
        pc.binary_length(array).fill_null(0).to_numpy() + 1
    )[:-1]
    chunk_starts = np.flatnonzero(np.diff(row_offsets // _CHUNK_BYTES, prepend=-1))
    return (slice(*bounds) for bounds in pairwise([*chunk_starts.tolist(), len(array)]))


def map_chunks(
    column: Column, make_transform: Callable[[], ArrayFunction], result_type: str
) -> Column:
    """Transform a string or binary column in chunks using an Arrow UDF.

    ``make_transform`` is called at most once per task and returns the function to apply.
    """

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        transform = None
        for batch in batches:
            transform = transform or make_transform()
            for chunk in iter_chunks(batch):
                yield transform(batch[chunk])

    return F.arrow_udf(run, result_type)(column)
