"""Document-level features that separate prose from low-quality text in any space-delimited language."""

from __future__ import annotations

import string
from itertools import pairwise

import numpy as np
import pyarrow as pa

from railhouse.llm.arrays import get_row_indices, row_sums
from railhouse.llm.texts import (
    LINE_FEED,
    to_byte_buffer,
    lower_ascii,
    hash_spans,
    find_spans,
    hash_windows,
    find_word_spans,
)

# Each byte class yields one feature: the fraction of the text's bytes in that class.
_BYTE_CLASSES = {
    "lower_case": string.ascii_lowercase.encode(),
    "upper_case": string.ascii_uppercase.encode(),
    "digits": string.digits.encode(),
    "white_space": string.whitespace.encode(),
    "punctuation": b".,;:'\"()-",
    "exclamations": b"!?",
    "symbols": b"#$%&*+/<=>@[\\]^_`{|}~",
    "beyond_ascii": bytes(range(128, 256)),
}
_ENDS_SENTENCE = np.isin(np.arange(256), list(b".!?"))
_IS_CAPITAL = np.isin(np.arange(256), list(_BYTE_CLASSES["upper_case"]))
_NGRAM_SIZE = 3


def _compute_repetition_ratios(
    hashes: np.ndarray, row_ids: np.ndarray, num_rows: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's fraction of duplicate items and the relative frequency of its top item."""
    row_bits = num_rows.bit_length()
    keys = np.sort(row_ids.astype(np.uint64) << (64 - row_bits) | hashes >> row_bits)
    run_starts = np.flatnonzero(np.diff(keys, prepend=~keys[:1]))
    max_counts = np.zeros(num_rows, np.int64)
    np.maximum.at(
        max_counts, row_ids[run_starts], np.diff(run_starts, append=len(keys))
    )
    item_counts = np.bincount(row_ids, minlength=num_rows)
    duplicate_counts = item_counts - np.bincount(
        row_ids[run_starts], minlength=num_rows
    )
    return duplicate_counts / np.maximum(item_counts, 1), max_counts / np.maximum(
        item_counts, 1
    )


def _extract_byte_features(
    data: np.ndarray, offsets: np.ndarray
) -> dict[str, np.ndarray]:
    counts = [
        np.bincount(data[start : end - 1], minlength=256)
        for start, end in pairwise(offsets)
    ]
    freqs = np.array(counts) / np.maximum(np.diff(offsets) - 1, 1)[:, None]
    class_ratios = {
        name: freqs[:, list(members)].sum(axis=1)
        for name, members in _BYTE_CLASSES.items()
    }
    return {
        **class_ratios,
        "byte_entropy": -(freqs * np.log2(np.maximum(freqs, 1e-12))).sum(axis=1),
    }


def _extract_word_features(
    data: np.ndarray, offsets: np.ndarray
) -> dict[str, np.ndarray]:
    words = find_word_spans(data, offsets)
    counts = np.diff(words.offsets)
    lengths = words.ends - words.starts
    hashes = hash_spans(lower_ascii(data), words)
    row_ids = get_row_indices(words.offsets)
    ngrams = hash_windows(hashes, _NGRAM_SIZE)
    valid_starts = np.flatnonzero(row_ids[: len(ngrams)] == row_ids[_NGRAM_SIZE - 1 :])
    dup_word_ratio, top_word_ratio = _compute_repetition_ratios(
        hashes, row_ids, len(counts)
    )
    dup_ngram_ratio, top_ngram_ratio = _compute_repetition_ratios(
        ngrams[valid_starts], row_ids[valid_starts], len(counts)
    )
    repeats_previous = (hashes == np.roll(hashes, 1)) & (
        np.diff(row_ids, prepend=-1) == 0
    )

    def mean(values: np.ndarray) -> np.ndarray:
        return row_sums(values, words.offsets) / np.maximum(counts, 1)

    return {
        "words": counts,
        "word_length": mean(lengths),
        "one_letter_words": mean(lengths == 1),
        "short_words": mean((lengths == 2) | (lengths == 3)),
        "long_words": mean(lengths > 15),
        "capitalised_words": mean(_IS_CAPITAL[data[words.starts]]),
        "sentence_ends": mean(_ENDS_SENTENCE[data[words.ends - 1]]),
        "doubled_words": mean(repeats_previous),
        "repeated_words": dup_word_ratio,
        "commonest_word": top_word_ratio,
        "repeated_phrases": dup_ngram_ratio,
        "commonest_phrase": top_ngram_ratio,
    }


def _extract_line_features(
    data: np.ndarray, offsets: np.ndarray
) -> dict[str, np.ndarray]:
    lines = find_spans(data != LINE_FEED, offsets)
    counts = np.maximum(np.diff(lines.offsets), 1)
    dup_line_ratio, _ = _compute_repetition_ratios(
        hash_spans(data, lines), get_row_indices(lines.offsets), len(counts)
    )
    return {
        "line_length": row_sums(lines.ends - lines.starts, lines.offsets) / counts,
        "finished_lines": row_sums(_ENDS_SENTENCE[data[lines.ends - 1]], lines.offsets)
        / counts,
        "repeated_lines": dup_line_ratio,
    }


def _extract_features(texts: pa.Array) -> dict[str, np.ndarray]:
    buffer = to_byte_buffer(texts)
    return {
        **_extract_byte_features(*buffer),
        **_extract_word_features(*buffer),
        **_extract_line_features(*buffer),
    }


def build_feature_matrix(texts: pa.Array) -> np.ndarray:
    """Build one feature row per text, in ``FEATURE_NAMES`` order. Null and empty texts get zeros."""
    return np.column_stack(list(_extract_features(texts).values())).astype(np.float32)


FEATURE_NAMES = tuple(_extract_features(pa.array([""])))
