"""Detect benchmark contamination, including items with substituted numbers, names or units.

Benchmark items and documents are split into sliding token windows, in both literal and template
form, and joined on the window hashes. A Bloom filter built from the item windows removes almost all
clean text before the join. Item windows are deduplicated and carry an occurrence count, so
repetitive texts do not inflate the join output.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from railhouse.llm.arrays import iter_chunks, to_lists
from railhouse.llm.templates import Canonicaliser, Tokens
from railhouse.llm.texts import sanitize_utf8, hash_windows
from railhouse.operators.columns import unique_column_name
from railhouse.operators.skew import broadcast_if_small, measured
from railhouse.scratch import materialize_as_table

# Min and max Bloom filter size, at about one 64-bit word per window. Overfilling the filter only
# raises the false positive rate.
_FILTER_WORDS = (2**16, 2**22)
# Offsets of the 6-bit hash fields that select a key's three probe bits within a word.
_BLOOM_PROBE_SHIFTS = (40, 46, 52)
# Passages belong to the same occurrence if their shifts differ by at most this many tokens.
_MAX_DRIFT = 4

_WINDOW_SCHEMA = (
    "key bigint, place bigint, slots array<bigint>, tokens bigint, is_literal boolean"
)
# Identifies a (document text, item text) pair in either literal or template form.
_PAIR_COLUMNS = (
    "doc_id",
    "text_key",
    "item_id",
    "item_key",
    "item_tokens",
    "is_literal",
)

# Takes all window hashes of one width and returns the indices to keep.
KeyFilter = Callable[[np.ndarray], np.ndarray]


@dataclass(frozen=True)
class ContaminationRule:
    """Thresholds for deciding that a benchmark item occurs in a document.

    Matching windows of ``window`` tokens must cover at least ``enough_tokens`` of the item, or the
    fraction ``enough_share`` of a short item, and span as many tokens in the document. Items
    shorter than a window must match in full. Items shorter than ``shortest_item`` tokens are
    skipped, because clean text would match them by chance.

    Template slots must be filled consistently: equal item values must map to equal document values,
    and distinct values to distinct ones. ``consistency`` is the smaller of the two distinct value
    counts divided by the number of distinct value pairs, which is 1 for a one-to-one substitution.
    """

    window: int = 8
    shortest_item: int = 5
    enough_tokens: int = 13
    enough_share: float = 0.8
    least_consistency: float = 0.75


def _build_window_columns(
    tokens: Tokens, width: int, key_filter: KeyFilter
) -> tuple[np.ndarray, dict]:
    """Return row indices and columns for selected windows in which at most half the tokens are slots."""
    keys = hash_windows(tokens.symbols, width)
    starts = key_filter(keys)
    rows = np.searchsorted(tokens.offsets, starts, side="right") - 1
    slots = tokens.slots[starts[:, None] + np.arange(width)]
    is_valid = (starts + width <= tokens.offsets[rows + 1]) & (
        2 * (slots != 0).sum(axis=1) <= width
    )
    starts = starts[is_valid]
    rows = rows[is_valid]
    slots = slots[is_valid]
    return rows, {
        "key": keys[starts].view(np.int64),
        "place": starts - tokens.offsets[rows],
        "slots": to_lists(
            slots.ravel().view(np.int64), width * np.arange(len(starts) + 1)
        ),
        "tokens": np.diff(tokens.offsets)[rows],
    }


def _extract_windows(
    texts: DataFrame,
    canonicaliser: Canonicaliser,
    widths: Sequence[int],
    key_filter: KeyFilter,
) -> DataFrame:
    """Explode ``text`` into its selected literal and template windows, keeping the other columns."""

    def generate_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch[row_slice]
            for batch in batches
            for row_slice in iter_chunks(batch["text"])
        ):
            tokenizations = canonicaliser.readings(chunk["text"].to_pylist())
            for is_literal, tokens in zip((True, False), tokenizations):
                for width in widths:
                    rows, columns = _build_window_columns(tokens, width, key_filter)
                    passthrough = chunk.drop_columns("text").take(rows)
                    passthrough_columns = dict(
                        zip(passthrough.column_names, passthrough.columns)
                    )
                    literal_flag = {"is_literal": np.full(len(rows), is_literal)}
                    yield pa.record_batch(passthrough_columns | columns | literal_flag)

    return texts.mapInArrow(
        generate_windows, f"{texts.drop('text').schema.toDDL()}, {_WINDOW_SCHEMA}"
    )


def _extract_item_windows(
    benchmark: DataFrame, canonicaliser: Canonicaliser, rule: ContaminationRule
) -> DataFrame:
    """Return the first occurrence of each distinct window per item, with its count in ``repeats``."""
    items = benchmark.select("item_id", sanitize_utf8("text").alias("text")).distinct()
    widths = range(min(rule.shortest_item, rule.window), rule.window + 1)
    keyed_items = items.withColumn("item_key", F.xxhash64("text"))
    windows = _extract_windows(
        keyed_items, canonicaliser, widths, lambda keys: np.arange(len(keys))
    )
    return (
        windows.where(F.size("slots") == F.least("tokens", F.lit(rule.window)))
        .groupBy("item_id", "item_key", "tokens", "is_literal", "key")
        .agg(
            F.min("place").alias("place"),
            F.min_by("slots", "place").alias("slots"),
            F.count("*").alias("repeats"),
        )
    )


def _build_bloom_filter(windows: DataFrame, num_windows: int) -> KeyFilter:
    """Broadcast a Bloom filter of the window keys and return a function that probes it."""
    num_words = min(
        max(2 ** num_windows.bit_length(), _FILTER_WORDS[0]), _FILTER_WORDS[1]
    )
    bits = F.expr(
        " | ".join(
            f"shiftleft(1L, int(key >> {shift} & 63))" for shift in _BLOOM_PROBE_SHIFTS
        )
    )
    by_word = windows.groupBy(F.col("key").bitwiseAND(num_words - 1).alias("word"))
    word_masks = by_word.agg(F.bit_or(bits).alias("bits")).toArrow()
    bitset = np.zeros(num_words, np.int64)
    bitset[word_masks["word"].to_numpy()] = word_masks["bits"].to_numpy()
    broadcast_bitset = windows.sparkSession.sparkContext.broadcast(bitset)

    def probe(keys: np.ndarray) -> np.ndarray:
        keys = keys.view(np.int64)
        words = broadcast_bitset.value[keys & (num_words - 1)]
        indices = np.flatnonzero(words)
        for shift in _BLOOM_PROBE_SHIFTS:
            indices = indices[
                (words[indices] >> (keys[indices] >> shift & 63)) & 1 == 1
            ]
        return indices

    return probe


def _match_windows(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule
) -> DataFrame:
    """Join document and item windows, returning each match's position, shift and slot value pairs."""
    canonicaliser = Canonicaliser()
    item_windows = materialize_as_table(
        _extract_item_windows(benchmark, canonicaliser, rule)
    )
    num_windows, widths = item_windows.agg(
        F.count("*"), F.collect_set(F.size("slots"))
    ).first()
    texts = docs.select("doc_id", sanitize_utf8("text").alias("text"))
    keyed_texts = texts.withColumn("text_key", F.xxhash64("text"))
    doc_windows = _extract_windows(
        keyed_texts,
        canonicaliser,
        widths,
        _build_bloom_filter(item_windows, num_windows),
    )

    lookup = broadcast_if_small(item_windows, num_windows * (104 + 8 * rule.window))
    slot_pairs = F.zip_with(
        "item.slots",
        "doc.slots",
        lambda item_slot, doc_slot: F.struct(item_slot.name("a"), doc_slot.name("b")),
    )
    joined = doc_windows.alias("doc").join(lookup.alias("item"), ["key", "is_literal"])
    return joined.withColumn("item_tokens", F.col("item.tokens")).select(
        *_PAIR_COLUMNS,
        "key",
        "repeats",
        F.col("doc.place").alias("start"),
        F.size("doc.slots").alias("width"),
        (F.col("doc.place") - F.col("item.place")).alias("shift"),
        F.filter(slot_pairs, lambda pair: pair.a != 0).alias("pairings"),
    )


def _collect_union(arrays: Column | str) -> Column:
    return F.array_distinct(F.flatten(F.collect_set(arrays)))


def _merge_into_passages(matches: DataFrame) -> DataFrame:
    """Merge consecutive matches into passages with ``start``, ``length``, ``shift`` and ``pairings``.

    Each window contributes the smaller of its occurrence counts in the passage and the item. Repeats
    align unambiguously only when those counts are equal, so such windows determine the passage's
    shift and slot pairs.
    """
    rank = F.row_number().over(Window.partitionBy(*_PAIR_COLUMNS).orderBy("start"))
    first_match = F.min(F.struct("start", "width", "shift", "repeats", "pairings"))
    is_aligned = F.col("uses") == F.col("repeats")
    return (
        matches.distinct()
        .withColumn("passage", F.col("start") - rank)
        .groupBy(*_PAIR_COLUMNS, "passage", "key")
        .agg(first_match.alias("first"), F.count("*").alias("uses"))
        .select(*_PAIR_COLUMNS, "passage", "uses", "first.*")
        .groupBy(*_PAIR_COLUMNS, "passage")
        .agg(
            F.min("start").alias("start"),
            (F.sum(F.least("uses", "repeats")) + F.max("width") - 1).alias("length"),
            F.min_by("shift", F.struct(~is_aligned, "start")).alias("shift"),
            _collect_union(F.when(is_aligned, F.col("pairings"))).alias("pairings"),
        )
    )


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule = ContaminationRule()
) -> DataFrame:
    """Find benchmark items in documents and return the best match per ``doc_id`` and ``item_id``.

    Each match has a ``coverage`` (the fraction of item tokens matched) and a ``consistency``. It is
    ``verbatim`` if the matched text differs only in case, punctuation and whitespace.

    Texts are searched in full, regardless of length or repetition. Null and empty texts on either
    side never match. Rows with the same id, including null, are searched separately and reported
    once. Empty input produces an empty result, and other columns are ignored.
    """
    start = F.col("start")
    length = F.col("length")
    shift = F.col("shift")
    by_shift = Window.partitionBy(*_PAIR_COLUMNS).orderBy(shift)
    is_new_occurrence = shift - F.lag(shift).over(by_shift) > _MAX_DRIFT
    item_start = F.greatest(
        F.least(start - shift, F.col("item_tokens") - length), F.lit(0)
    )
    covered_positions = _collect_union(F.sequence(item_start, item_start + length - 1))
    matched_tokens = F.least(
        F.size(covered_positions), F.max(start + length) - F.min(start)
    )
    coverage = F.col("matched") / F.col("item_tokens")
    min_distinct_values = F.least(
        *(F.size(F.array_distinct(F.col("pairings")[side])) for side in "ab")
    )
    consistency = F.coalesce(
        F.try_divide(min_distinct_values, F.size("pairings")), F.lit(1.0)
    )
    return (
        _merge_into_passages(_match_windows(docs, benchmark, rule))
        .withColumn("is_apart", is_new_occurrence)
        .withColumn("occurrence", F.count_if("is_apart").over(by_shift))
        .groupBy(*_PAIR_COLUMNS, "occurrence")
        .agg(
            matched_tokens.alias("matched"),
            _collect_union("pairings").alias("pairings"),
        )
        .withColumns({"coverage": coverage, "consistency": consistency})
        .where(
            (F.col("matched") >= rule.enough_tokens) | (coverage >= rule.enough_share)
        )
        .where(F.col("consistency") >= rule.least_consistency)
        .withColumnRenamed("is_literal", "verbatim")
        .groupBy("doc_id", "item_id")
        .agg(F.max(F.struct("coverage", "consistency", "verbatim")).alias("best"))
        .select("doc_id", "item_id", "best.*")
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule = ContaminationRule()
) -> DataFrame:
    """Drop rows whose ``doc_id`` is flagged by :func:`find_leaks`, leaving the rest unchanged."""
    leak_id_col = unique_column_name(docs, "id")
    leaks = (
        find_leaks(docs, benchmark, rule)
        .select(F.col("doc_id").alias(leak_id_col))
        .distinct()
    )
    return docs.join(
        measured(leaks), F.col("doc_id").eqNullSafe(F.col(leak_id_col)), "left_anti"
    )
