"""Test graph algorithms against brute-force reference implementations."""

from __future__ import annotations

from collections import Counter
from heapq import heappop, heappush
from itertools import pairwise
from random import Random
from unittest.mock import patch

import numpy as np
import pytest
from pyspark.sql import functions as F

from railhouse.analytics.queries import train_legs
from railhouse.network.queries import station_importance
from railhouse.operators import graph, skew
from railhouse.operators.graph import shortest_paths, connected_components, page_rank
from tests.builders import collect_sorted


@pytest.fixture(params=["broadcast", "shuffled"])
def either_join(request, monkeypatch, configure):
    """Run the test with both broadcast joins (small graphs) and shuffle joins (large graphs)."""
    if request.param == "shuffled":
        monkeypatch.setattr(skew, "BROADCAST_BYTES", 0)
        configure("spark.sql.autoBroadcastJoinThreshold", "-1")


def exact_page_rank(weights: dict[tuple, int]) -> dict:
    nodes = sorted({node for edge in weights for node in edge})
    adjacency = np.array(
        [[weights.get((src, dst), 0) for dst in nodes] for src in nodes], float
    )
    adjacency[adjacency.sum(axis=1) == 0] = 1
    transition = 0.85 * adjacency / adjacency.sum(axis=1, keepdims=True) + 0.15 / len(
        nodes
    )
    return dict(zip(nodes, np.linalg.matrix_power(transition, 1024)[0]))


def test_connected_components_with_long_chain_star_and_self_loop(spark, either_join):
    chain = Random(1).sample(range(100), 100)
    edges = [
        *pairwise(chain),
        *((205, leaf) for leaf in range(200, 210)),
        (201, 205),
        (300, 300),
    ]
    result_df = connected_components(spark.createDataFrame(edges, "src long, dst long"))
    assert collect_sorted(result_df, "node", "component", "component_size") == [
        *((node, 0, 100) for node in range(100)),
        *((node, 200, 10) for node in range(200, 210)),
    ]


def test_connected_components_converges_on_chain_needing_many_iterations(spark):
    chain_df = spark.range(20_000).selectExpr("id AS src", "id + 1 AS dst")
    result_df = (
        connected_components(chain_df).groupBy("component", "component_size").count()
    )
    assert collect_sorted(result_df) == [(0, 20_001, 20_001)]


def assert_shortest_paths_from_zero(spark, edges):
    expected, heap = {}, [(0, 0, 0)]
    while heap:
        cost, hops, node = heappop(heap)
        if node not in expected:
            expected[node] = cost, hops
            for _, dst, edge_cost in (edge for edge in edges if edge[0] == node):
                heappush(heap, (cost + edge_cost, hops + 1, dst))
    edges_df = spark.createDataFrame(edges, "src long, dst long, cost long")
    paths_df = shortest_paths(
        edges_df.withColumn("hops", F.lit(1)), spark.range(1).toDF("node"), 1
    )
    assert {node: (cost, hops) for node, cost, hops in paths_df.collect()} == expected


def test_shortest_paths_with_zero_cost_edges_ties_and_unreachable_nodes(
    spark, either_join
):
    rng = Random(2)
    edges = [(node, node + 1, rng.randrange(2)) for node in range(24)]
    edges += [
        (node, node + rng.randint(-3, 2), rng.randrange(3)) for node in range(3, 40)
    ]
    assert_shortest_paths_from_zero(spark, edges)


def test_shortest_paths_on_long_chain_needs_far_fewer_steps_than_hops(spark):
    rng, length = Random(4), 400
    edges = [
        (a, b, rng.randint(1, 9))
        for n in range(length)
        for a, b in ((n, n + 1), (n + 1, n))
    ]
    with patch.object(graph, "_relax", wraps=graph._relax) as relax_spy:
        assert_shortest_paths_from_zero(spark, edges)
    assert relax_spy.call_count * graph._STEPS_PER_PASS < length / 5


def test_page_rank_with_dangling_node_rank_sink_and_directed_chain(spark, either_join):
    weights = dict.fromkeys(pairwise(range(12)), 1) | {
        (11, 10): 5,
        (3, 20): 2,
        (5, 0): 9,
    }
    edges = [(*edge, weight) for edge, weight in weights.items()]
    result_df = page_rank(
        spark.createDataFrame(edges, "src long, dst long, weight long")
    )
    assert dict(result_df.collect()) == pytest.approx(
        exact_page_rank(weights), rel=1e-3
    )


def test_station_importance_matches_page_rank_of_legs(spark, any_data):
    legs = collect_sorted(train_legs(spark, any_data), "from_station", "to_station")
    out_degree, in_degree = map(Counter, zip(*legs))
    rows = station_importance(spark, any_data).collect()
    scores = {row.station_short_code: row.importance for row in rows}
    assert scores == pytest.approx(exact_page_rank(Counter(legs)), rel=1e-3)
    assert sum(scores.values()) == pytest.approx(1)
    for station, legs_in, legs_out, _ in rows:
        assert (legs_in, legs_out) == (in_degree[station], out_degree[station])
