"""Encode full texts as token ids using a Hugging Face ``tokenizers`` file."""

from __future__ import annotations

import os
import re
from itertools import batched, chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from railhouse.llm.arrays import map_chunks, mix64, lengths_to_offsets, to_binary
from railhouse.llm.huffman import ID_TYPE
from railhouse.llm.texts import (
    Spans,
    to_byte_buffer,
    lower_ascii,
    sanitize_utf8,
    find_word_spans,
)
from railhouse.operators.skew import coalesce_scan

# Each task caches words of up to 24 bytes in 2**_SLOT_BITS slots, up to _REMEMBERED_IDS token ids.
_SLOT_BITS, _REMEMBERED_IDS = 21, 2**23
_KEY_BYTES = 24
# Cache key masks, indexed by word length. The last is all zeros, for words too long to cache.
_KEY_MASKS = np.array(
    [
        list((b"\xff" * length).ljust(_KEY_BYTES, b"\0"))
        for length in [*range(_KEY_BYTES + 1), 0]
    ],
    np.uint8,
).view("<u8")
# End of the Latin, Greek and Cyrillic blocks, where Unicode normalization never merges two letters.
_ALPHABETS_END = 0x530
# Punctuation that does not appear in contractions or special tokens.
_IS_PUNCTUATION = bytes(byte in b'!"#$%&)*,.:;?' for byte in range(256))
_ENCODE_BATCH_SIZE = 256

# Flattened token ids for a batch of texts, with per-text offsets.
IdRows = tuple[np.ndarray, np.ndarray]


def get_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _flatten_rows(rows: list[list[int]]) -> IdRows:
    return np.fromiter(chain.from_iterable(rows), ID_TYPE), lengths_to_offsets(
        list(map(len, rows))
    )


def _gather(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> IdRows:
    """Concatenate the given slices of ``values`` and return them with their offsets."""
    offsets = lengths_to_offsets(lengths)
    return (
        values.take(np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])),
        offsets,
    )


def _pre_tokenize(data: np.ndarray, offsets: np.ndarray) -> Spans:
    """Split on whitespace, then split again wherever punctuation follows an ASCII letter."""
    starts, ends, _ = find_word_spans(data, offsets)
    punct_indices = np.flatnonzero(
        np.frombuffer(data.tobytes().translate(_IS_PUNCTUATION), bool)
    )
    prev_bytes = lower_ascii(data[punct_indices - 1])
    splits = punct_indices[(prev_bytes >= ord("a")) & (prev_bytes <= ord("z"))]
    insert_at = np.searchsorted(starts, splits)
    starts = np.insert(starts, insert_at, splits)
    ends = np.insert(ends, insert_at - 1, splits)
    return Spans(starts, ends, np.searchsorted(starts, offsets))


class _Encoder:
    """Per-task tokenizer that encodes batches of text."""

    def __init__(self, path: str, end_id: int) -> None:
        # Disable tokenizer parallelism, since Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._end_id = end_id

    def __call__(self, texts: pa.Array) -> pa.Array:
        ids, offsets = self._ids_of(texts)
        terminated_ids = np.insert(ids, offsets[1:], self._end_id)
        return to_binary(terminated_ids, offsets + np.arange(len(offsets)))

    def _ids_of(self, texts: pa.Array) -> IdRows:
        return self._encode(texts.to_pylist())

    def _encode(self, texts: list[str]) -> IdRows:
        rows = [
            encoding.ids
            for batch in batched(texts, _ENCODE_BATCH_SIZE)
            for encoding in self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
        ]
        return _flatten_rows(rows)


class _CachedWordEncoder(_Encoder):
    """Caches token ids in a hash table keyed by exact word bytes, tokenizing only cache misses."""

    def __init__(self, path: str, end_id: int) -> None:
        super().__init__(path, end_id)
        self._keys = np.zeros((2**_SLOT_BITS, _KEY_BYTES // 8), np.uint64)
        # For each slot, the (start, length) of the cached word's token ids.
        self._places = np.zeros((2**_SLOT_BITS, 2), np.int32)
        self._ids = np.zeros(_REMEMBERED_IDS, ID_TYPE)
        self._used = 0
        self._spellings = self._letter_spellings()
        self._plain_word = re.compile(f"[{''.join(map(chr, self._spellings))}]+")

    def _letter_spellings(self) -> dict[int, str]:
        """Map letters to their normalized, pre-tokenized forms, omitting any that split a word."""
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer

        def preprocess(text: str) -> list[str]:
            normalized = (
                normalizer.normalize_str(text) if normalizer is not None else text
            )
            return [piece for piece, _ in pre_tokenizer.pre_tokenize_str(normalized)]

        letters = filter(str.isalpha, map(chr, range(_ALPHABETS_END)))
        char_map = {letter: "".join(preprocess(letter)) for letter in letters}
        return {
            ord(letter): replacement
            for letter, replacement in char_map.items()
            if preprocess(f"a{letter}a")
            == [char_map["a"] + replacement + char_map["a"]]
        }

    def _ids_of(self, texts: pa.Array) -> IdRows:
        if self._used > _REMEMBERED_IDS:
            self._keys[:], self._used = 0, 0
        data, offsets = to_byte_buffer(texts)
        starts, ends, word_offsets = _pre_tokenize(data, offsets)
        lengths = ends - starts

        # XOR maps spaces to zero. Words contain no spaces, so a zero-padded key also encodes length.
        padded = np.concatenate([data ^ 0x20, np.zeros(_KEY_BYTES, np.uint8)])
        keys = np.ndarray(len(data), f"V{_KEY_BYTES}", padded, strides=(1,))[
            starts
        ].view("<u8")
        keys = keys.reshape(-1, _KEY_BYTES // 8) & _KEY_MASKS.take(
            lengths, axis=0, mode="clip"
        )
        hashes = mix64(keys[:, 0] + 3 * keys[:, 1] + 5 * keys[:, 2])
        slots = (hashes >> (64 - _SLOT_BITS)).view(np.int64)
        mismatch_0, mismatch_1, mismatch_2 = (self._keys.take(slots, axis=0) != keys).T
        misses = np.flatnonzero(
            mismatch_0 | mismatch_1 | mismatch_2 | (lengths > _KEY_BYTES)
        )

        id_ranges = self._places.take(slots, axis=0)
        words = to_binary(
            *_gather(data, starts[misses], lengths[misses])
        ).dictionary_encode()
        distinct_words = words.dictionary.cast(pa.string()).to_numpy(
            zero_copy_only=False
        )
        id_ranges[misses] = self._learn(distinct_words)[words.indices.to_numpy()]
        self._keys[slots[misses]], self._places[slots[misses]] = (
            keys[misses],
            id_ranges[misses],
        )
        ids, id_offsets = _gather(self._ids, *id_ranges.T)
        return ids, id_offsets[word_offsets]

    def _learn(self, words: np.ndarray) -> np.ndarray:
        """Encode words, cache their token ids, and return each word's (start, length) in the cache."""
        id_ranges = np.empty((len(words), 2), np.int32)
        is_plain = np.fromiter(map(bool, map(self._plain_word.fullmatch, words)), bool)
        for mask, encode in ((is_plain, self._encode_plain), (~is_plain, self._encode)):
            ids, offsets = encode(words[mask].tolist())
            if self._used + len(ids) > len(self._ids):
                self._ids = np.resize(self._ids, self._used + len(ids))
            self._ids[self._used : self._used + len(ids)] = ids
            id_ranges[mask] = np.column_stack(
                [self._used + offsets[:-1], np.diff(offsets)]
            )
            self._used += len(ids)
        return id_ranges

    def _encode_plain(self, words: list[str]) -> IdRows:
        """Encode letter-only words directly with the model; the full pipeline takes twice as long."""
        encode = self._tokenizer.model.tokenize
        char_map = self._spellings
        return _flatten_rows(
            [[token.id for token in encode(word.translate(char_map))] for word in words]
        )


def tokenize(
    docs: DataFrame, path: str, end_id: int, *, by_word: bool = False
) -> DataFrame:
    """Return ``doc_id`` and token ``ids``, ending in ``end_id``, as little-endian uint32 bytes.

    ``path`` must be readable on every executor. Null text is treated as empty, text is never
    truncated, and no special tokens are added.

    ``by_word`` enables a per-task word cache, which produces the same ids several times faster. It
    requires a tokenizer that drops whitespace and splits punctuation from letters.
    """
    encoder_cls = _CachedWordEncoder if by_word else _Encoder
    ids = map_chunks(sanitize_utf8("text"), lambda: encoder_cls(path, end_id), "binary")
    return coalesce_scan(docs.select("doc_id", "text")).select(
        "doc_id", ids.alias("ids")
    )
