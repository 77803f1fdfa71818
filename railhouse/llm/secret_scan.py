"""Detect credentials in text using known patterns and a characters-per-token heuristic.

A vocabulary trained on natural language averages three to five characters per token on prose and
code, but only one or two on random strings.
"""

from __future__ import annotations

import base64
import re
from bisect import bisect_right
from collections.abc import Iterator
from functools import cached_property
from itertools import accumulate

import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame

from railhouse.llm.arrays import map_chunks
from railhouse.llm.texts import sanitize_utf8

SECRET_KINDS = ("assign", "access", "hex", "random")

# Known secret formats: (regex, capture group containing the secret, minimum secret length).
_SECRET_PATTERNS = {
    "assign": (
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        2,
        6,
    ),
    "access": (r"AKIA[A-Z0-9]{16,}", 0, 20),
    "hex": (r"[0-9a-f]{24,}", 0, 24),
}

# Strings that look random but are public: MD5 and SHA digests, integrity hashes and UUIDs.
_DIGEST = re.compile(
    r"(?:0x)?(?:[0-9a-f]{32}|[0-9a-f]{40}|[0-9a-f]{56}|[0-9a-f]{64}|[0-9a-f]{96}|[0-9a-f]{128})"
    r"|sha(?:1|256|384|512)-[a-z0-9+/]+=*"
    r"|[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}",
    re.IGNORECASE,
)
# One part of an identifier or path: a single-case or camel-case word, a number, both, or the
# alphabet. Other runs of 20 or more same-case letters count as words only if they tokenize as such.
_IDENTIFIER_PART = re.compile(
    r"(?:[A-Z]{1,19}|[a-z]{0,19}+(?:[A-Z][a-z]{2,18}+)*+|(?i:abcdefghijklmnopqrstuvwxyz)+)[0-9]*"
)

# Pre-tokenization regex for tiktoken-format vocabularies, applied before BPE merges.
_SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# BPE merging takes superlinear time, so long strings are encoded in chunks of this length.
_CHUNK_LENGTH = 512

_SPANS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
)

Span = tuple[str, int, int]


def _is_digest_or_identifier(candidate: str) -> bool:
    return bool(_DIGEST.fullmatch(candidate)) or all(
        _DIGEST.fullmatch(part)
        or all(map(_IDENTIFIER_PART.fullmatch, re.split("[-_+=]", part)))
        for part in candidate.split("/")
    )


def _iter_matches(
    texts: pa.Array, pattern: str
) -> Iterator[tuple[int, Iterator[re.Match]]]:
    """Yield (row, matches) per matching text. Arrow filters out the rest much faster than re."""
    for row in pc.indices_nonzero(pc.match_substring_regex(texts, pattern)).to_pylist():
        yield row, re.finditer(pattern, texts[row].as_py(), re.ASCII)


class _SecretScanner:
    """Per-task scanner that finds secret spans in batches of text."""

    def __init__(
        self, vocabulary_path: str, min_length: int, max_chars_per_token: float
    ) -> None:
        self._vocabulary = vocabulary_path
        self._candidate = f"[A-Za-z0-9+/_-]{{{min_length},}}={{0,2}}"
        self._most_chars_per_token = max_chars_per_token

    @cached_property
    def _encoding(self) -> tiktoken.Encoding:
        with open(self._vocabulary, "rb") as lines:
            ranks = {
                base64.b64decode(token): int(rank)
                for token, rank in map(bytes.split, lines)
            }
        return tiktoken.Encoding(
            "secret-scan",
            pat_str=_SPLIT_PATTERN,
            mergeable_ranks=ranks,
            special_tokens={},
        )

    def _is_random(self, candidate: str) -> bool:
        if _is_digest_or_identifier(candidate):
            return False
        chunks = (
            candidate[i : i + _CHUNK_LENGTH]
            for i in range(0, len(candidate), _CHUNK_LENGTH)
        )
        num_tokens = sum(len(self._encoding.encode_ordinary(chunk)) for chunk in chunks)
        return len(candidate) <= self._most_chars_per_token * num_tokens

    def _random_spans(
        self, candidates: Iterator[re.Match], known_spans: list[Span]
    ) -> list[Span]:
        """Return spans for random-looking candidates that are not contained in a known span."""
        bounds = sorted((start, end) for _, start, end in known_spans)
        starts = [start for start, _ in bounds]
        max_ends = list(accumulate((end for _, end in bounds), max, initial=0))
        return [
            ("random", *match.span())
            for match in candidates
            if max_ends[bisect_right(starts, match.start())] < match.end()
            and self._is_random(match[0])
        ]

    def __call__(self, texts: pa.Array) -> pa.Array:
        spans: list[list[Span]] = [[] for _ in range(len(texts))]
        for kind, (pattern, group, min_length) in _SECRET_PATTERNS.items():
            for row, matches in _iter_matches(texts, pattern):
                valid_matches = (
                    match for match in matches if len(match[group]) >= min_length
                )
                spans[row] += [(kind, *match.span()) for match in valid_matches]
        for row, candidates in _iter_matches(texts, self._candidate):
            spans[row] += self._random_spans(candidates, spans[row])
        for row_spans in spans:
            row_spans.sort(key=lambda span: (span[1], SECRET_KINDS.index(span[0])))
        return pa.array(spans, _SPANS_TYPE)


def find_secrets(
    docs: DataFrame,
    vocabulary_path: str,
    *,
    min_length: int = 20,
    max_chars_per_token: float = 1.9,
) -> DataFrame:
    """Scan each full text and add its ``secrets`` spans, ordered by start, then ``SECRET_KINDS``.

    A span has a ``kind``, plus a ``start`` and exclusive ``end`` in code points. The kinds are:

    - ``assign``: a password, secret, token or API key assigned a value of 6 or more characters,
      spanning from the start of the keyword to the end of the value
    - ``access``: a cloud access key id
    - ``hex``: 24 or more lowercase hexadecimal digits
    - ``random``: any other run of at least ``min_length`` base64 characters that is not a digest
      or identifier and averages at most ``max_chars_per_token`` when tokenized with
      ``vocabulary_path``, a tiktoken rank file that must be readable on every executor

    Spans of the same kind never overlap; spans of different kinds may. Null or empty text has no
    spans. Rows are scanned independently without a shuffle, so duplicate rows get identical spans
    and empty input gives empty output. An existing ``secrets`` column is replaced; all other
    columns are preserved.
    """
    spans = map_chunks(
        sanitize_utf8("text"),
        lambda: _SecretScanner(vocabulary_path, min_length, max_chars_per_token),
        "array<struct<kind: string, start: bigint, end: bigint>>",
    )
    return docs.withColumn("secrets", spans)
