"""Test Huffman-coded token files with exact round trips and against the reference tokenizer."""

from __future__ import annotations

import random
import zlib
from itertools import accumulate, product

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from railhouse.llm import queries, tokenizing
from railhouse.llm.huffman import ID_TYPE, HuffmanCode, compute_code_lengths
from railhouse.llm.token_files import read_token_files, write_token_files
from railhouse.llm.tokenizing import tokenize, get_tokenizer_path
from tests.llm.corpus import make_prose, table, collect_sorted, with_clashing_columns

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "It's  ΟΔΟΣ İstanbul e\u0301 \u0301x 12,5€ 😀\x1c\x85\xa0\u2003end\0",
    "a<|endoftext|>b <|startoftext|> 's ' s",
    "x" * 5000,
    make_prose(1, 250_000),
]


def packed(ids: list[int]) -> bytes:
    return np.array(ids, ID_TYPE).tobytes()


def reference_token_ids(name: str, texts: list[str | None]) -> list[bytes]:
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    return [
        packed([*tokenizer.encode(t or "", add_special_tokens=False).ids, 1])
        for t in texts
    ]


@settings(max_examples=60)
@given(st.lists(st.integers(1, 500), min_size=2, max_size=6), st.integers(3, 4))
def test_code_lengths_are_optimal_within_length_limit(counts, max_length):
    lengths = compute_code_lengths(np.array(counts), max_length)
    candidates = np.array(list(product(range(1, max_length + 1), repeat=len(counts))))
    decodable = candidates[(0.5**candidates).sum(axis=1) <= 1]
    assert lengths.max() <= max_length and (0.5**lengths).sum() == 1
    assert lengths @ counts == (decodable @ counts).min()


def test_rejects_too_many_ids_for_length_limit():
    with pytest.raises(ValueError, match="9 ids in at most 3 bits"):
        compute_code_lengths(np.ones(9, int), 3)


def test_canonical_codes_are_ordered_by_length_then_id():
    code = HuffmanCode(
        compute_code_lengths(np.array([1, 8, 0, 1, 4]), 20), block_size=2
    )
    encoded = code.encode(pa.array([packed([1, 4, 0, 3])]))[0].as_py()
    assert encoded == {
        "checkpoints": [0, 3],
        "bits": bytes([0b0_10_110_11, 0b1_0000000]),
    }


@settings(max_examples=200)
@given(
    st.lists(st.lists(st.integers(0, 39), max_size=60), min_size=1), st.integers(1, 9)
)
def test_encode_decode_round_trip(rows, block_size):
    code = HuffmanCode(compute_code_lengths(2 ** np.arange(40), longest=14), block_size)
    original = pa.array(map(packed, rows), pa.binary())
    counts = pa.array(map(len, rows), pa.int64())
    assert code.decode(counts, *code.encode(original).flatten()) == original


def test_block_decodes_independently_from_checkpoint():
    ids = list(range(30))
    code = HuffmanCode(compute_code_lengths(np.arange(1, 31) ** 3, 12), block_size=10)
    encoded = code.encode(pa.array([packed(ids)]))[0].as_py()
    # Deliberately corrupt the first block.
    bits = pa.array([b"\xff\x00\xff" + encoded["bits"][3:]])
    last_block = code.decode(
        pa.array([10]), pa.array([encoded["checkpoints"][2:]]), bits
    )
    assert last_block.to_pylist() == [packed(ids[20:])]


@pytest.mark.parametrize(
    "name, by_word", [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)]
)
def test_token_ids_match_reference_tokenizer(spark, monkeypatch, name, by_word):
    monkeypatch.setattr(tokenizing, "_REMEMBERED_IDS", 5)
    docs = with_clashing_columns(table(spark, enumerate(EDGE_CASE_TEXTS * 2))).coalesce(
        1
    )
    tokens = tokenize(docs, get_tokenizer_path(name), end_id=1, by_word=by_word)
    assert collect_sorted(tokens) == list(
        enumerate(reference_token_ids(name, EDGE_CASE_TEXTS) * 2)
    )


def test_word_cache_preserves_token_ids_at_any_load_factor(monkeypatch):
    monkeypatch.setattr(tokenizing, "_SLOT_BITS", 6)
    encode = tokenizing._CachedWordEncoder(
        get_tokenizer_path("word_bpe_49k.json"), end_id=1
    )
    rng = random.Random(0)
    fragments = [*"aAJİΣß'.,1\0 \n\u030c\u1100\u1161", "'s", "a" * 23, "<|endoftext|>"]
    for alphabet in [fragments] * 5 + [[*map(chr, range(0x600)), *" " * 500]] * 5:
        texts = ["".join(rng.choices(alphabet, k=40)) for _ in range(200)]
        assert encode(pa.array(texts)).to_pylist() == reference_token_ids(
            "word_bpe_49k.json", texts
        )
    assert encode(pa.array([""])).to_pylist() == [packed([1])]


def test_files_are_sorted_and_preserve_null_and_duplicate_rows(
    spark, like_a_cluster, tmp_path
):
    typical_rows = [
        (n * 7 - 900, packed([n % 50, 70_000] * (n % 9))) for n in range(400)
    ]
    edge_case_rows = [(2**62, packed([5] * 700_000)), (2**62 + 1, None)]
    rows = [(None, packed([3])), *typical_rows, typical_rows[-1], *edge_case_rows]
    tokens = table(spark, reversed(rows), "doc_id bigint, ids binary")
    write_token_files(tokens.withColumn("start", F.lit("mine")), str(tmp_path))

    counts = [len(ids or b"") // 4 for _, ids in rows]
    starts = list(accumulate(counts, initial=0))
    expected = [(n, *span, ids or b"") for (n, ids), *span in zip(rows, starts, counts)]
    assert collect_sorted(read_token_files(spark, str(tmp_path))) == expected
    assert collect_sorted(
        read_token_files(spark, str(tmp_path), F.col("doc_id") == -893)
    ) == [expected[2]]

    files = sorted((tmp_path / "documents").glob("*.parquet"))
    assert len(files) > 4
    assert [
        start for f in files for start in pq.read_table(f)["start"].to_pylist()
    ] == starts[:-1]


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_handles_empty_corpus_and_empty_documents(spark, tmp_path, texts):
    tokens = tokenize(
        table(spark, enumerate(texts)), get_tokenizer_path("word_bpe_49k.json"), 1
    )
    write_token_files(tokens, str(tmp_path))
    expected = [(n, n, 1, packed([1])) for n in range(len(texts))]
    assert collect_sorted(read_token_files(spark, str(tmp_path))) == expected


def test_query_matches_reference_tokenizer(spark, usual_data):
    docs = pq.read_table(f"{usual_data}/documents.parquet").sort_by("doc_id")
    ids = reference_token_ids("word_bpe_49k.json", docs["text"].to_pylist())
    counts = [len(row) // 4 for row in ids]
    starts = accumulate(counts, initial=0)
    expected = list(
        zip(docs["doc_id"].to_pylist(), starts, counts, map(zlib.crc32, ids))
    )
    assert collect_sorted(queries.huffman_token_ids(spark, usual_data)) == expected
