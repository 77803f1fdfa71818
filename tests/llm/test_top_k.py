"""Test top-k search against a brute-force reference implementation."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from railhouse.catalog import get_reference_sql
from railhouse.llm import queries
from railhouse.llm.top_k import quantize, top_inner_products
from railhouse.operators import skew
from tests.comparison import assert_matches_sql
from tests.llm.corpus import table, collect_sorted, with_clashing_columns

VECTORS_SCHEMA = "vec_id bigint, vector array<bigint>"


def brute_force(
    query_rows: list[tuple], candidate_rows: list[tuple], k: int
) -> list[tuple]:
    def drop_nulls(rows: list[tuple]) -> list[tuple]:
        return [
            (n, v) for n, v in rows if n is not None and v is not None and None not in v
        ]

    results = []
    for query_id, query in drop_nulls(query_rows):
        candidates = [
            (n, vector) for n, vector in drop_nulls(candidate_rows) if n != query_id
        ]
        scores = sorted(
            (-sum(a * b for a, b in zip(query, vector)), n) for n, vector in candidates
        )
        results += [
            (query_id, rank, n, -score) for rank, (score, n) in enumerate(scores[:k], 1)
        ]
    return sorted(results)


def search(
    spark, query_rows: list[tuple], candidate_rows: list[tuple], k: int, **options
) -> list[tuple]:
    dfs = (
        with_clashing_columns(table(spark, rows, VECTORS_SCHEMA))
        for rows in (query_rows, candidate_rows)
    )
    return collect_sorted(top_inner_products(*dfs, k, **options))


@pytest.mark.parametrize("reach", [1, 128, 2**28])
def test_matches_brute_force_with_many_tiles_and_ties(
    spark, monkeypatch, like_a_cluster, reach
):
    monkeypatch.setattr(skew, "BROADCAST_BYTES", 0)
    rng = random.Random(reach)
    rows = [
        (n, [rng.randint(-reach, reach) if n % 3 else reach for _ in range(4)])
        for n in rng.sample(range(-200, 200), 400)
    ]
    assert search(spark, rows[:40], rows, 7, block_rows=16) == brute_force(
        rows[:40], rows, 7
    )


def test_handles_edge_case_rows_and_fewer_candidates_than_k(spark):
    rows = [
        (1, [1, 2]),
        (1, [1, 2]),
        (2, [-3]),
        (3, []),
        (4, [5] * 3000),
        (5, None),
        (6, [1, None]),
        (None, [9, 9]),
    ]
    assert search(spark, rows, rows, 20) == brute_force(rows, rows, 20)


def test_handles_zero_vectors_and_empty_inputs(spark):
    zeros = [(n, [0, 0]) for n in range(5)]
    assert search(spark, zeros[:1], zeros, 2) == [(0, 1, 1, 0), (0, 2, 2, 0)]
    assert search(spark, zeros[:1], zeros[:1], 2, skip_own_id=False) == [(0, 1, 0, 0)]
    assert search(spark, [], zeros, 2) == search(spark, zeros, [], 2) == []


def test_rejects_vectors_whose_scores_could_overflow(spark):
    with pytest.raises(ValueError, match="too long"):
        search(spark, [(1, [2**40])], [(2, [2**40])], 1)


def test_quantize_rounds_down_and_returns_null_for_invalid_vectors(spark):
    embeddings = [[0.5, -0.001], [], None, [1.0, None], [math.nan], [-math.inf]]
    df = table(spark, enumerate(embeddings), "vec_id bigint, embedding array<float>")
    vectors = collect_sorted(df.select("vec_id", quantize(F.col("embedding"), 64)))
    assert [vector for _, vector in vectors] == [[32, -1], [], None, None, None, None]


def test_query_matches_reference_sql(spark, usual_data):
    query = queries.nearest_embeddings
    assert (
        assert_matches_sql(
            query(spark, usual_data), get_reference_sql(query), usual_data
        )
        > 0
    )
