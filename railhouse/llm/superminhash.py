"""Compute word shingle sets and their SuperMinHash signatures.

See Ertl, "SuperMinHash - A New Minwise Hashing Algorithm for Jaccard Similarity Estimation", 2017.
"""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa

from railhouse.llm.arrays import mix64, lengths_to_offsets, get_row_indices
from railhouse.llm.texts import (
    to_byte_buffer,
    lower_ascii,
    hash_spans,
    hash_windows,
    find_word_spans,
)

_UNSET = np.iinfo(np.uint64).max
# Maximum number of elements whose permutations a task holds in memory at once.
_ELEMENTS_AT_ONCE = 2**15


def compute_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct ``width``-word shingle hashes, with per-text offsets.

    ASCII letters are lowercased. A text with fewer than ``width`` words forms a single shingle,
    and a text with no words has none.
    """
    data, offsets = to_byte_buffer(texts)
    word_spans = find_word_spans(data, offsets)
    word_hashes = hash_spans(lower_ascii(data), word_spans)
    window_hashes = hash_windows(word_hashes, width)

    def get_distinct_shingles(start: int, end: int) -> np.ndarray:
        if end - start < width:
            return hash_windows(word_hashes[start:end], max(end - start, 1))
        shingles = np.sort(window_hashes[start : end - width + 1])
        return np.concatenate(
            [shingles[:1], shingles[1:][shingles[1:] != shingles[:-1]]]
        )

    sets = [
        get_distinct_shingles(start, end)
        for start, end in pairwise(word_spans.offsets.tolist())
    ]
    return np.concatenate(sets), lengths_to_offsets(list(map(len, sets)))


def _update_signatures(
    elements: np.ndarray, set_ids: np.ndarray, signatures: np.ndarray
) -> None:
    """Update each set's signature in place with the per-slot minimum over the given elements.

    Each element permutes the slots, one Fisher-Yates step per rank. Its candidate value for the
    selected slot is that rank plus a random fraction. Once all of a set's slots are below the next
    rank, its signature cannot change, so its elements terminate early.
    """
    size, count = signatures.shape[1], len(elements)
    permutations = np.repeat(np.arange(size, dtype=np.min_scalar_type(size)), count)
    element_ids = np.arange(count)
    active_sets = np.arange(len(signatures))
    is_active = np.ones(len(signatures), bool)
    for rank, salt in enumerate(mix64(np.arange(1, size + 1, dtype=np.uint64))):
        hashes = mix64(elements + salt)
        swap_indices = (
            ((hashes >> 32) * (size - rank) >> 32).view(np.int64) + rank
        ) * count + element_ids
        slots = permutations[swap_indices]
        permutations[swap_indices] = permutations[rank * count + element_ids]
        np.minimum.at(
            signatures.ravel(), set_ids * size + slots, hashes & 0xFFFFFFFF | rank << 32
        )

        is_active[active_sets] = signatures[active_sets].max(axis=1) >> 32 > rank
        if not is_active[active_sets].all():
            active_sets = active_sets[is_active[active_sets]]
            mask = is_active[set_ids]
            elements = elements[mask]
            set_ids = set_ids[mask]
            element_ids = element_ids[mask]
            if not len(elements):
                return


def compute_signatures(
    elements: np.ndarray, offsets: np.ndarray, size: int
) -> np.ndarray:
    """Return a signature of ``size`` slots for each set.

    The fraction of matching slots estimates the Jaccard similarity of two sets. An element assigns
    a different rank to each slot, so it rarely supplies a disproportionate share of the minimums.
    This gives lower variance than MinHash with independent hash functions.
    """
    signatures = np.full((len(offsets) - 1, size), _UNSET, np.uint64)
    set_ids = get_row_indices(offsets)
    for start in range(0, len(elements), _ELEMENTS_AT_ONCE):
        batch = slice(start, start + _ELEMENTS_AT_ONCE)
        first, last = set_ids[batch][[0, -1]]
        _update_signatures(
            elements[batch], set_ids[batch] - first, signatures[first : last + 1]
        )
    return signatures


def compute_band_keys(signatures: np.ndarray, num_bands: int) -> np.ndarray:
    """Return an LSH key for each signature and band, hashing the band's index and values."""
    keys = np.arange(num_bands, dtype=np.uint64)
    for values in signatures.reshape(len(signatures), num_bands, -1).transpose(2, 0, 1):
        keys = mix64(mix64(keys) ^ values)
    return keys
