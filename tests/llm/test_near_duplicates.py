"""Tests for near-duplicate grouping and SuperMinHash against naive reference implementations."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pytest

from railhouse.catalog import get_reference_sql
from railhouse.llm import queries, superminhash, union_find
from railhouse.llm.arrays import mix64, lengths_to_offsets
from railhouse.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    group_near_duplicates,
)
from railhouse.llm.superminhash import compute_signatures
from tests.comparison import assert_matches_sql
from tests.llm.corpus import (
    sort_nulls_first,
    keeps_clashing_columns,
    split_words,
    table,
    collect_sorted,
    with_clashing_columns,
    words,
)


def brute_force(texts: list[str], shingle_size: int) -> list[tuple]:
    def get_shingles(text: str) -> set:
        tokens = split_words(text.encode().lower().decode())
        starts = range(max(len(tokens) - shingle_size + 1, 1) if tokens else 0)
        return {tuple(tokens[start : start + shingle_size]) for start in starts}

    shingles, groups = list(map(get_shingles, texts)), list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if shingles[a] and 100 * len(shingles[a] & shingles[b]) >= 80 * len(
            shingles[a] | shingles[b]
        ):
            low, high = sorted((groups[a], groups[b]))
            groups = [low if group == high else group for group in groups]
    return [(n, len(shingles[n]), group, n == group) for n, group in enumerate(groups)]


def apply_random_edits(
    original: list[str], num_edits: int, rng: random.Random
) -> list[str]:
    edited = list(original)
    for _ in range(num_edits):
        i = rng.randrange(len(edited))
        edited[i : i + 1] = rng.choice([[], ["the"], [edited[i], f"new{rng.random()}"]])
    return edited


def test_early_termination_does_not_change_signatures(monkeypatch):
    monkeypatch.setattr(superminhash, "_ELEMENTS_AT_ONCE", 64)
    size = 16
    offsets = lengths_to_offsets([1, 0, 3, 200, 0, 20])
    elements = mix64(np.arange(offsets[-1], dtype=np.uint64))
    salts = mix64(np.arange(1, size + 1, dtype=np.uint64))
    for row, signature in enumerate(compute_signatures(elements, offsets, size)):
        expected = [2**64 - 1] * size
        for element in elements[offsets[row] : offsets[row + 1]]:
            slots = list(range(size))
            for rank, hash_value in enumerate(mix64(element + salts).tolist()):
                swap_index = rank + ((hash_value >> 32) * (size - rank) >> 32)
                slots[rank], slots[swap_index] = slots[swap_index], slots[rank]
                expected[slots[rank]] = min(
                    expected[slots[rank]], (rank << 32) + hash_value % 2**32
                )
        assert signature.tolist() == expected


def test_estimates_are_unbiased_with_lower_variance_than_minhash():
    elements = mix64(np.arange(1500 * 50, dtype=np.uint64)).reshape(-1, 50)
    offsets = 45 * np.arange(len(elements) + 1)
    left, right = (
        compute_signatures(s.ravel(), offsets, 128)
        for s in (elements[:, :45], elements[:, 5:])
    )
    estimates = (left == right).mean(axis=1)
    assert estimates.mean() == pytest.approx(0.8, abs=0.003)
    assert estimates.var() < 0.65 * (0.8 * 0.2 / 128)


@pytest.mark.parametrize("links_per_task", [1000, 20])
def test_union_find_merges_chains_within_and_across_tasks(
    spark, monkeypatch, links_per_task
):
    monkeypatch.setattr(union_find, "LINKS_PER_TASK", links_per_task)
    nodes = random.Random(0).sample(range(-500, 500), 120)
    chains = nodes[:100], nodes[100:]
    edges_df = table(
        spark, [edge for c in chains for edge in zip(c, c[1:])], "a bigint, b bigint"
    )
    expected = sorted((node, min(chain)) for chain in chains for node in chain)
    assert collect_sorted(union_find.find_connected_components(edges_df)) == expected


def test_dense_clusters_near_threshold_match_brute_force(spark, like_a_cluster):
    rng, variants = random.Random(2), []
    for _ in range(260):
        parent = (
            rng.choice(variants) if variants and rng.random() < 0.4 else words(1, 90)
        )
        variants.append(apply_random_edits(parent, rng.randint(1, 4), rng))
    boilerplate = [
        words(2, 40) + words(100 + n, rng.randint(1, 14)) for n in range(120)
    ]
    sliding_windows = [words(3, 400)[4 * n : 4 * n + 60] for n in range(60)]
    texts = list(
        map(" ".join, variants + boilerplate + sliding_windows + variants[:20] * 3)
    )
    rng.shuffle(texts)
    expected = brute_force(texts, 4)
    assert 30 < sum(is_representative for *_, is_representative in expected) < 300
    docs_df = table(spark, enumerate(texts))
    assert (
        collect_sorted(
            group_near_duplicates(docs_df, SimilarityConfig(shingle_words=4))
        )
        == expected
    )


def test_similarity_threshold_and_tokenization_edge_cases(spark):
    long_doc = words(5, 200_000)
    texts = [
        *(" ".join(words(6, count)) for count in (14, 12)),
        *(" ".join(words(7, count)) for count in (104, 83)),
        *(
            "Two\tWORDS",
            "two\n\vwords ",
            "two\xa0words",
            "two",
            "Äh",
            "äh",
            "",
            "",
            " ",
        ),
        *(
            " ".join(long_doc),
            " ".join(long_doc[:-9]),
            " ".join(long_doc[:100_000] + words(8, 100_000)),
        ),
    ]
    actual = collect_sorted(group_near_duplicates(table(spark, enumerate(texts))))
    assert actual == brute_force(texts, 5)
    assert [row[0] for row in actual if not row[3]] == [1, 5, 14]


def test_keeps_one_row_per_group_with_null_and_duplicate_ids(spark):
    rows = [(1, "a b"), (1, "a b"), (2, "A B"), (2, "c"), (3, "c")]
    rows += [(None, "a b"), (4, None), (5, "")]
    docs_df = with_clashing_columns(table(spark, rows))
    deduplicated_df = drop_near_duplicates(docs_df)
    actual = deduplicated_df.collect()
    assert sort_nulls_first(row[:2] for row in actual) == [
        (None, "a b"),
        (1, "a b"),
        (4, None),
        (5, ""),
    ]
    assert deduplicated_df.columns == docs_df.columns and keeps_clashing_columns(actual)


def test_empty_input(spark):
    assert drop_near_duplicates(table(spark, [])).collect() == []


def test_query_matches_reference_sql(spark, usual_data):
    query = queries.near_duplicate_groups
    assert (
        assert_matches_sql(
            query(spark, usual_data), get_reference_sql(query), usual_data
        )
        > 0
    )
