"""Tests for the array helpers used by the text operators, checked against plain Python."""

from __future__ import annotations

from itertools import pairwise

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from railhouse.llm.arrays import from_binary, iter_chunks, to_binary
from railhouse.llm.texts import to_byte_buffer, hash_spans, find_word_spans
from tests.llm.corpus import split_words

TEXTS = st.lists(st.none() | st.text("ab\0é😀 \t\n\v\x1c\xa0", max_size=40), min_size=1)


@settings(max_examples=200)
@given(TEXTS)
def test_word_spans_match_reference_and_hashes_match_iff_words_are_equal(texts):
    data, offsets = to_byte_buffer(pa.array(["sliced off", *texts], pa.string())[1:])
    spans = find_word_spans(data, offsets)
    words = [
        data[start:end].tobytes().decode()
        for start, end in zip(spans.starts, spans.ends)
    ]
    assert [words[a:b] for a, b in pairwise(spans.offsets)] == list(
        map(split_words, texts)
    )
    hashes = hash_spans(data, spans).tolist()
    assert len(set(words)) == len(set(hashes)) == len(set(zip(words, hashes)))


def test_long_word_hash_depends_on_every_byte_and_its_position():
    variants = ["a" * i + "b" + "a" * (99 - i) for i in range(100)]
    data, offsets = to_byte_buffer(pa.array(variants))
    assert len(set(hash_spans(data, find_word_spans(data, offsets)))) == 100


@given(st.lists(st.binary(), min_size=1))
def test_binary_rows_round_trip(rows):
    assert to_binary(*from_binary(pa.array(rows, pa.binary()))).to_pylist() == rows


def test_chunks_cover_all_rows_and_are_split_by_size():
    rows = pa.array(["x" * 300_000] * 9 + [None, "", "y" * 3_000_000, "z"])
    chunks = [rows[chunk_slice].to_pylist() for chunk_slice in iter_chunks(rows)]
    assert sum(chunks, []) == rows.to_pylist()
    assert list(map(len, chunks)) == [4, 3, 5, 1]
    assert list(iter_chunks(rows[:0])) == []
