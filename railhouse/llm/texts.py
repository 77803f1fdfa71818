"""Vectorized 64-bit hashing of words and word n-grams over batches of text."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from railhouse.llm.arrays import (
    from_binary,
    mix64,
    lengths_to_offsets,
    get_row_indices,
    get_element_positions,
    row_sums,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
LINE_FEED = 10

_HASH_MULTIPLIER = 0x9E3779B97F4A7C15
_LOW_BYTE_MASKS = np.array(
    [2 ** (8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)


class Spans(NamedTuple):
    """Spans in a buffer of concatenated texts. Text ``i`` has spans ``offsets[i]:offsets[i + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray


def sanitize_utf8(text: Column | str) -> Column:
    """Make text decodable in Python: null becomes empty and invalid UTF-8 becomes U+FFFD."""
    return F.coalesce(F.make_valid_utf8(text), F.lit(""))


def to_byte_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return one UTF-8 buffer of the texts, each terminated by a line feed, and their offsets."""
    data, offsets = from_binary(texts)
    return np.insert(data, offsets[1:], LINE_FEED), offsets + np.arange(len(offsets))


def lower_ascii(data: np.ndarray) -> np.ndarray:
    return np.frombuffer(data.tobytes().lower(), np.uint8)


def find_spans(mask: np.ndarray, offsets: np.ndarray) -> Spans:
    """Return the maximal runs of True in ``mask``. The last value for each text must be False."""
    edges = np.flatnonzero(np.diff(mask, prepend=False))
    starts, ends = edges[::2].copy(), edges[1::2]
    return Spans(starts, ends, np.searchsorted(starts, offsets))


def find_word_spans(data: np.ndarray, offsets: np.ndarray) -> Spans:
    """Return the spans that match ``WORD_PATTERN``."""
    return find_spans((data != 0x20) & ((data < 0x09) | (data > 0x0D)), offsets)


def hash_spans(data: np.ndarray, spans: Spans) -> np.ndarray:
    """Hash the full contents of each span, eight bytes at a time."""
    padded = np.concatenate([data.view(np.uint8), np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(data.nbytes + 1, "<u8", padded, strides=(1,))
    starts = spans.starts * data.itemsize
    sizes = (spans.ends - spans.starts) * data.itemsize
    hashes = mix64(uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(sizes, 8)])

    long_spans = np.flatnonzero(sizes > 8)
    offsets = lengths_to_offsets((sizes[long_spans] - 1) // 8)
    span_ids = long_spans[get_row_indices(offsets)]
    byte_offsets = 8 * get_element_positions(offsets) + 8
    chunks = (
        uint64_view[starts[span_ids] + byte_offsets]
        & _LOW_BYTE_MASKS[np.minimum(sizes[span_ids] - byte_offsets, 8)]
    )
    hashes[long_spans] += row_sums(
        mix64(mix64(chunks) + byte_offsets.view(np.uint64)), offsets
    )
    return mix64(hashes + sizes.view(np.uint64))


def hash_windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return a hash of each sliding window of ``width`` hashes, indexed by start position."""
    num_windows = max(len(hashes) - width + 1, 0)
    window_hashes = np.full(num_windows, width, np.uint64)
    for offset in range(width):
        window_hashes *= _HASH_MULTIPLIER
        window_hashes += hashes[offset : offset + num_windows]
    return mix64(window_hashes)
