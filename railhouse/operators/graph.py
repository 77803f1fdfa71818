"""Iterative, join-based graph algorithms over edges with ``src`` and ``dst`` columns.

Each algorithm runs to convergence, not for a fixed number of iterations, and materializes its
intermediate state. Map-side aggregation keeps high-degree nodes from becoming bottlenecks.
"""

from __future__ import annotations

import math
from itertools import combinations_with_replacement, count

import numpy as np
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from railhouse.operators.skew import (
    broadcast_if_small,
    lookup_join,
    measured,
    estimate_max_bytes,
)
from railhouse.scratch import materialize_as_table, checkpoint

# Steps per query plan. Each pass ends with a checkpoint and a convergence check.
_STEPS_PER_PASS = 6
# Nodes of higher degree are not contracted, which bounds the shortcuts created per node.
_MAX_BYPASSED_EDGES = 48
# State is written as one file per core or per this many bytes, not one per shuffle partition.
_TASK_BYTES = 64 * 2**20


def _edge(src: Column | str, dst: Column | str) -> Column:
    return F.named_struct(F.lit("src"), src, F.lit("dst"), dst)


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.select(F.inline(F.array(_edge("src", "dst"), _edge("dst", "src"))))


def _find_min_neighbours(edges: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return the minimum of each ``src`` and its neighbours as ``least``."""
    return edges.groupBy("src").agg(
        F.least("src", F.min("dst")).alias("least"), *extra_aggs
    )


def _check_star_convergence(
    links: DataFrame, num_partitions: int
) -> tuple[DataFrame, bool]:
    """Return each node's minimum neighbour, materialized, and whether all components are stars.

    They are stars if every node with a smaller neighbour has degree 1. This is observed during
    the write, so it needs no extra job.
    """
    is_inner = ((F.min("dst") < F.col("src")) & (F.count("*") > 1)).alias("is_inner")
    observation = Observation()
    nodes = _find_min_neighbours(_symmetrize_edges(links), is_inner).coalesce(
        num_partitions
    )
    min_neighbours = materialize_as_table(
        nodes.observe(observation, F.count_if("is_inner").alias("inner")).drop(
            "is_inner"
        )
    )
    return min_neighbours, not observation.get["inner"]


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each non-isolated ``node`` with its ``component`` (minimum node) and component size.

    Edges are rewired towards smaller nodes until only stars are left, which takes few passes even
    on long chains (Kiveris et al., "Connected Components in MapReduce and Beyond", 2014).
    """
    src, dst = F.col("src"), F.col("dst")
    oriented_edges = edges.select(
        F.greatest(src, dst).alias("src"), F.least(src, dst).alias("dst")
    )
    links = checkpoint(oriented_edges.where(src != dst).distinct())
    # Upper bound: each edge has two nodes, and a row of any two nodes is no wider than two edges.
    lookup_bytes = 4 * estimate_max_bytes(links)
    num_partitions = max(
        edges.sparkSession.sparkContext.defaultParallelism, lookup_bytes // _TASK_BYTES
    )

    def join_min_neighbours(df: DataFrame, min_neighbours: DataFrame) -> DataFrame:
        return lookup_join(
            df, broadcast_if_small(min_neighbours, lookup_bytes), ["src"]
        )

    while lookup_bytes:
        min_neighbours, has_converged = _check_star_convergence(links, num_partitions)
        if has_converged:
            break
        # Edges have src > dst, so each is rewired to the minimum neighbour of its smaller endpoint.
        reversed_edges = links.select(dst.alias("src"), src.alias("dst"))
        large_star_edges = join_min_neighbours(
            reversed_edges, min_neighbours
        ).selectExpr("dst AS src", "least AS dst")
        small_star_edges = join_min_neighbours(
            large_star_edges, _find_min_neighbours(large_star_edges)
        ).select(
            F.when(dst == F.col("least"), src).otherwise(dst).alias("src"),
            F.col("least").alias("dst"),
        )
        links = materialize_as_table(
            small_star_edges.distinct().coalesce(num_partitions)
        )

    leaves = links.select(src.alias("node"), dst.alias("component"))
    sizes = leaves.groupBy("component").agg((F.count("*") + 1).alias("component_size"))
    roots = sizes.withColumn("node", F.col("component"))
    leaves_with_size = lookup_join(
        leaves, broadcast_if_small(sizes, lookup_bytes), ["component"]
    )
    return leaves_with_size.unionByName(roots)


def _with_self_loops(edges: DataFrame, **loop_values: float) -> DataFrame:
    """Add a self-loop to each node to carry its state to the next step."""
    nodes = _symmetrize_edges(edges).select("src").distinct()
    literal_cols = {name: F.lit(value) for name, value in loop_values.items()}
    self_loops = nodes.withColumns(
        {"dst": F.col("src"), "is_loop": F.lit(True), **literal_cols}
    )
    return edges.withColumn("is_loop", F.lit(False)).unionByName(self_loops)


def _contract_nodes(edges: DataFrame, seed: int) -> DataFrame:
    """Replace an independent set of low-degree nodes with shortcut edges.

    Distances between the remaining nodes are preserved. New edges are flagged ``is_shortcut``.
    """
    priority = F.xxhash64("src", F.lit(seed))
    neighbour_priority = F.xxhash64("dst", F.lit(seed))
    is_selected = (priority < F.min(neighbour_priority)) & (
        F.count("*") <= _MAX_BYPASSED_EDGES
    )
    nodes = _symmetrize_edges(edges).groupBy("src").agg(is_selected.alias("drawn"))
    selected_nodes = measured(nodes.where("drawn").select(F.col("src").alias("via")))

    src_matches = F.col("src") == F.col("via")
    dst_matches = F.col("dst") == F.col("via")
    in_edges = edges.join(selected_nodes, dst_matches).select(
        "via", F.struct("src", "cost", "hops").alias("a")
    )
    out_edges = edges.join(selected_nodes, src_matches).select(
        "via", F.struct("dst", "cost", "hops").alias("b")
    )
    shortcuts = in_edges.join(out_edges, "via").selectExpr(
        "a.src",
        "b.dst",
        "a.cost + b.cost AS cost",
        "a.hops + b.hops AS hops",
        "true AS is_shortcut",
    )
    remaining_edges = edges.join(selected_nodes, src_matches, "left_anti").join(
        selected_nodes, dst_matches, "left_anti"
    )
    return (
        shortcuts.union(
            remaining_edges.select("src", "dst", "cost", "hops", F.lit(False))
        )
        .where(F.col("src") != F.col("dst"))
        .groupBy("src", "dst")
        .agg(F.min(F.struct("cost", "hops", "is_shortcut")).alias("best"))
        .select("src", "dst", "best.*")
    )


def _relax(links: DataFrame, reached: DataFrame) -> DataFrame:
    """Run one pass, relaxing at each step the outgoing edges of nodes that just improved."""
    candidate = F.struct(
        (F.col("best.cost") + F.col("cost")).alias("cost"),
        (F.col("best.hops") + F.col("hops")).alias("hops"),
        (~F.col("is_loop")).alias("improved"),
    )
    is_active = F.col("is_loop") | F.col("best.improved")
    target_node = F.col("dst").alias("src")
    for _ in range(_STEPS_PER_PASS):
        active_edges = lookup_join(links, reached, ["src"]).where(is_active)
        reached = active_edges.groupBy(target_node).agg(F.min(candidate).alias("best"))
    return reached


def shortest_paths(
    edges: DataFrame, sources: DataFrame, passes_before_contraction: int = 10
) -> DataFrame:
    """Find the minimum ``cost`` from any source to each reachable ``node``; fewest ``hops`` wins ties.

    Edges must have a non-negative integer ``cost`` and a positive number of ``hops``.
    Bellman-Ford alone takes one step per hop, and a railway line can have any number of hops. So
    after ``passes_before_contraction`` passes, each pass also contracts the subgraph unreached at
    that point and adds the shortcuts to the edges (based on Geisberger et al., "Contraction
    Hierarchies", 2008).
    """
    links = checkpoint(_with_self_loops(edges, cost=0, hops=0))
    link_bytes = estimate_max_bytes(links)
    zero = F.lit(0).cast("bigint")
    initial_best = F.struct(
        zero.alias("cost"), zero.alias("hops"), F.lit(True).alias("improved")
    )
    source_paths = sources.select(
        F.col("node").alias("src"), initial_best.alias("best")
    )
    reached, unreached_edges = source_paths, None
    for pass_number in count(1):
        reached = checkpoint(_relax(broadcast_if_small(links, link_bytes), reached))
        if reached.where("best.improved").isEmpty():
            break
        if pass_number == passes_before_contraction:
            unreached_edges = links.where(~F.col("is_loop")).join(
                reached, "src", "left_anti"
            )
        if unreached_edges is not None:
            unreached_edges = materialize_as_table(
                _contract_nodes(unreached_edges, seed=pass_number)
            )
            shortcuts = unreached_edges.where("is_shortcut").withColumn(
                "is_loop", F.lit(False)
            )
            links = materialize_as_table(links.union(shortcuts.select(*links.columns)))
            link_bytes = estimate_max_bytes(links)
    paths = reached.where(F.col("best.hops") > 0).unionByName(source_paths)
    return paths.select(F.col("src").alias("node"), "best.cost", "best.hops")


def _solve_anderson_weights(inner_products: list[float]) -> list[float]:
    """Solve for weights that sum to 1 and minimize the norm of the weighted sum of residuals."""
    gram = np.zeros((_STEPS_PER_PASS, _STEPS_PER_PASS))
    upper_indices = np.triu_indices(_STEPS_PER_PASS)
    gram[upper_indices] = gram.T[upper_indices] = inner_products
    ridge = 1e-10 * np.eye(_STEPS_PER_PASS)
    weights = np.linalg.solve(gram / gram.max() + ridge, np.ones(_STEPS_PER_PASS))
    return (weights / weights.sum()).tolist()


def page_rank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-3
) -> DataFrame:
    """Compute each ``node``'s PageRank ``score`` using edge ``weight``, to a relative tolerance.

    Dangling nodes use the normal teleport distribution, so scores are proportional to the solution
    of ``x = 1 + damping * (x propagated along the edges)``. Once a step changes no x by more than
    e, every x has a relative error of at most e, or about 2e after normalizing the sum to 1.

    Each pass starts from the minimum-residual combination of the previous pass's iterates (reduced
    rank extrapolation), as long as that beats the guaranteed convergence rate of plain iteration.
    """
    out_weights = edges.groupBy("src").agg(F.sum("weight").alias("outgoing"))
    damped_weight = F.col("weight") / F.col("outgoing") * damping
    transitions = lookup_join(edges, out_weights, ["src"]).select(
        "src", "dst", damped_weight.alias("share")
    )
    links = measured(_with_self_loops(transitions, share=0.0))

    iterate_names = [f"x{step}" for step in range(_STEPS_PER_PASS + 1)]
    x = [F.col(name) for name in iterate_names]
    passthrough_aggs = [
        F.sum(F.when(F.col("is_loop"), F.col(name))).alias(name)
        for name in iterate_names
    ]
    residuals = [current - previous for previous, current in zip(x, x[1:])]
    inner_products_agg = F.array(
        *(F.sum(a * b) for a, b in combinations_with_replacement(residuals, 2))
    )
    metrics = (
        F.max(F.abs(residuals[-1])),
        F.sum(F.abs(residuals[-1])),
        F.sum(x[-1]),
        inner_products_agg,
    )

    state = links.where("is_loop")
    initial_score = F.lit(1 / (1 - damping))
    use_extrapolation = True
    previous_l1_residual = math.inf
    while True:
        state = state.select("src", initial_score.alias(iterate_names[0]))
        for step in range(1, _STEPS_PER_PASS + 1):
            next_score = (F.sum(x[step - 1] * F.col("share")) + 1).alias(
                iterate_names[step]
            )
            contributions = lookup_join(links, state, ["src"])
            state = contributions.groupBy(F.col("dst").alias("src")).agg(
                *passthrough_aggs[:step], next_score
            )
        state = checkpoint(state)
        max_residual, l1_residual, total_score, inner_products = state.agg(
            *metrics
        ).first()
        if max_residual is None or max_residual <= tolerance / (2 + tolerance):
            return state.select(
                F.col("src").alias("node"), (x[-1] / F.lit(total_score)).alias("score")
            )
        use_extrapolation = (
            use_extrapolation
            and l1_residual <= previous_l1_residual * damping**_STEPS_PER_PASS
        )
        previous_l1_residual = l1_residual
        initial_score = x[-1]
        if use_extrapolation:
            weights = _solve_anderson_weights(inner_products)
            initial_score = sum(
                weight * iterate for weight, iterate in zip(weights, x[1:])
            )
