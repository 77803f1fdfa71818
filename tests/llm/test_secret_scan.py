"""Tests for secret scanning. All keys and passwords in this file are fake."""

from __future__ import annotations

import hashlib
import random
import re
import string

import pyarrow.parquet as pq
import pytest

from railhouse.llm import queries
from railhouse.llm.secret_scan import find_secrets
from railhouse.llm.tokenizing import get_tokenizer_path
from tests.llm.corpus import (
    keeps_clashing_columns,
    make_prose,
    table,
    with_clashing_columns,
)

SECRET_KEY = "q7Zx0LmV2pRt9KdW4sYb8HnJ"
HEX_TOKEN = "0123456789abcdef01234567"
AWS_ACCESS_KEY = "AKIA" + "Q7ZX0LMV2PRT9KDW"


def scan(spark, texts: list[str | None]) -> list[list[tuple[str, str]]]:
    docs_df = with_clashing_columns(table(spark, enumerate(texts)))
    rows = (
        find_secrets(docs_df, get_tokenizer_path("byte_bpe_50k.tiktoken"))
        .orderBy("doc_id")
        .collect()
    )
    assert not texts or keeps_clashing_columns(rows)
    return [
        [(kind, row.text[start:end]) for kind, start, end in row.secrets]
        for row in rows
    ]


def reference_secret_spans(text: str) -> list[tuple[int, int, str, int]]:
    """Match the known secret patterns with simple regexes, then drop matches that are too short."""
    assignment_regex = r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    rules = [
        ("assign", re.compile(assignment_regex, re.ASCII | re.IGNORECASE), 2, 6),
        ("access", re.compile("AKIA[A-Z0-9]+"), 0, 20),
        ("hex", re.compile("[0-9a-f]+"), 0, 24),
    ]
    return sorted(
        (match.start(), order, kind, match.end())
        for order, (kind, pattern, group, min_length) in enumerate(rules)
        for match in pattern.finditer(text)
        if len(match[group]) >= min_length
    )


def test_known_pattern_boundary_cases(spark):
    cases = {
        None: [],
        "": [],
        "password=12345": [],
        '😀é PassWord\' :  "123456"': [("assign", "PassWord' :  \"123456")],
        "\u017fecret=123456 to\u212aen=123456": [],
        "token=token = abcdefg": [],
        f"apikey: {HEX_TOKEN}": [
            ("assign", f"apikey: {HEX_TOKEN}"),
            ("hex", HEX_TOKEN),
        ],
        f"{HEX_TOKEN[1:]}.": [],
        f"{AWS_ACCESS_KEY} {AWS_ACCESS_KEY[:-1]}": [("access", AWS_ACCESS_KEY)],
        f"secret={SECRET_KEY} and {SECRET_KEY}": [
            ("assign", f"secret={SECRET_KEY}"),
            ("random", SECRET_KEY),
        ],
        f"{make_prose(1, 300_000)} {SECRET_KEY}": [("random", SECRET_KEY)],
    }
    assert scan(spark, [*cases, *cases]) == [*cases.values(), *cases.values()]
    assert scan(spark, []) == []


def test_known_patterns_match_reference_on_fuzzed_text(spark):
    parts = [
        "token",
        "Api_Key",
        "=",
        ":",
        " ",
        "'",
        "AKIA",
        "Q7ZX0LMV",
        "abcdef012345",
        "é",
        "\n",
    ]
    rng = random.Random(0)
    texts = ["".join(rng.choices(parts, k=200)) for _ in range(200)]
    actual = [
        [span for span in spans if span[0] != "random"] for spans in scan(spark, texts)
    ]
    assert actual == [
        [(kind, t[a:b]) for a, _, kind, b in reference_secret_spans(t)] for t in texts
    ]
    assert {kind for spans in actual for kind, _ in spans} == {
        "assign",
        "access",
        "hex",
    }


def test_detects_random_strings(spark):
    rng = random.Random(1)
    alphabet = string.ascii_letters + string.digits + "+/"
    keys = [
        "".join(rng.choices(alphabet, k=length))
        for length in [20, 32, 40, 64] * 100 + [9000]
    ]
    detected = [
        spans == [("random", key)] for key, spans in zip(keys, scan(spark, keys))
    ]
    assert detected[-1] and sum(detected) >= 0.98 * len(keys)


def test_digests_and_identifiers_are_not_flagged_as_random(spark):
    digest = hashlib.sha256(b"").hexdigest()
    non_secrets = [
        digest,
        digest.upper(),
        f"objects/{digest[:40]}/raw",
        "123E4567-E89B-12D3-A456-426614174000",
        "sha256-47DEQpj8HBSa+/TImW+5JCeuQeRkm5NMpJWZG3hSuFU=",
        "getHTTPResponseHeaderValue",
        "x86_64-pc-linux-gnu-gcc-12",
        "MAX_RETRY_COUNT_PER_HOST_V2",
        "Donaudampfschifffahrtsgesellschaft",
        "31415926535897932384626433",
        "-" * 40,
    ]
    assert not [
        span
        for spans in scan(spark, non_secrets)
        for span in spans
        if span[0] == "random"
    ]


def test_query_counts_and_hashes_known_pattern_matches(spark, usual_data):
    rows_by_id = {
        row.doc_id: row for row in queries.secret_spans(spark, usual_data).collect()
    }
    for doc in pq.read_table(f"{usual_data}/documents.parquet").to_pylist():
        row, spans = rows_by_id[doc["doc_id"]], reference_secret_spans(doc["text"])
        serialized = ",".join(f"{kind}:{start}:{end}" for start, _, kind, end in spans)
        counts = tuple(serialized.count(kind) for kind in ("assign", "access", "hex"))
        assert row[1:] == (
            *counts,
            hashlib.sha256(serialized.encode()).hexdigest(),
            serialized,
        )
    assert any(row.spans for row in rows_by_id.values())


def test_assignment_span_starts_at_variable_name(spark, tmp_path):
    table(spark, [(1, f'😀 token = "{HEX_TOKEN}"')]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    serialized = "assign:2:35,hex:11:35"
    digest = hashlib.sha256(serialized.encode()).hexdigest()
    assert queries.secret_spans(spark, str(tmp_path)).collect() == [
        (1, 1, 0, 1, digest, serialized)
    ]


@pytest.mark.parametrize("alphabet", [string.ascii_lowercase, string.ascii_uppercase])
def test_distinguishes_single_case_random_strings_from_long_words(spark, alphabet):
    rng = random.Random(2)
    keys = ["".join(rng.choices(alphabet, k=length)) for length in [20, 32, 64] * 50]
    words = [
        "donaudampfschifffahrtsgesellschaft",
        "lentokonesuihkuturbiinimoottori",
        "ANTIDISESTABLISHMENTARIANISM",
        alphabet,
        string.ascii_letters + string.digits + "+/",
    ]
    spans = scan(spark, words + keys)
    assert not any(spans[: len(words)])
    detected = [
        key_spans == [("random", key)]
        for key, key_spans in zip(keys, spans[len(words) :])
    ]
    assert sum(detected) >= 0.9 * len(keys)
