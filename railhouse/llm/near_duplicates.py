"""Cluster near-duplicate documents by the Jaccard similarity of their word shingles.

1. A single pass computes a SuperMinHash signature per text and splits it into LSH bands. Documents
   with identical shingle sets collapse into one *node*, identified by their minimum id, so exact
   duplicates add no further work.
2. Nodes that match in a band share a *bucket*. Each is compared with the bucket's minimum node on
   full shingle sets, and union-find merges the resulting edges into connected components. This
   resolves almost all buckets.
3. A bucket whose remaining nodes span several components may contain more edges, but comparing all
   pairs would be quadratic in the bucket size. These nodes are instead indexed by their rarest
   shingles. This prefix filtering misses no edges (Xiao et al., "Efficient Similarity Joins for
   Near Duplicate Detection", 2008). They are then compared with a few *pivots* at a time until no
   bucket spans multiple components.

Buckets are only aggregated and joined, never collected, so even a very large bucket is distributed
across tasks.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import chain, pairwise, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from railhouse.llm.arrays import map_chunks, to_lists
from railhouse.llm.superminhash import (
    compute_band_keys,
    compute_shingle_sets,
    compute_signatures,
)
from railhouse.llm.union_find import find_connected_components
from railhouse.operators.columns import unique_column_name
from railhouse.operators.skew import lookup_join, measured
from railhouse.scratch import materialize_as_table

# Number of pivots taken from outside a bucket's largest component, in the first iterations and in
# all later ones. Spark applies a per-group top-k limit before the shuffle for k up to 1,000.
_FIRST_PIVOTS, _MOST_PIVOTS = (10, 100), 1000


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingling and LSH settings. Texts match if their Jaccard similarity is at least ``percent``.

    Banding misses a pair of similarity s with probability ``(1 - s ** band_rows) ** bands``:
    by default one in eight million at 80%. A lower ``percent`` needs more or shorter bands.
    """

    shingle_words: int = 5
    percent: int = 80
    bands: int = 40
    band_rows: int = 5

    def is_reached(self, overlap: Column, size: Column, other_size: Column) -> Column:
        """Check whether sets of these sizes with ``overlap`` common shingles meet the threshold."""
        return 100 * overlap.cast("bigint") >= self.percent * (
            size + other_size - overlap
        )


def _compute_sketches(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Compute each text's shingle set ``size``, 128-bit set ``fingerprint`` and LSH ``buckets``."""
    width = config.shingle_words
    bands = config.bands
    band_rows = config.band_rows

    def sketch_chunk(chunk: pa.Array) -> pa.Array:
        shingles, offsets = compute_shingle_sets(chunk, width)
        keys = compute_band_keys(
            compute_signatures(shingles, offsets, bands * band_rows), bands
        )
        buckets = to_lists(keys.ravel().view(np.int64), bands * np.arange(len(offsets)))
        digests = [
            xxhash.xxh3_128_digest(shingles[start:end])
            for start, end in pairwise(offsets)
        ]
        columns = [pa.array(np.diff(offsets)), pa.array(digests), buckets]
        return pa.StructArray.from_arrays(columns, ["size", "fingerprint", "buckets"])

    sketch_type = "struct<size: bigint, fingerprint: binary, buckets: array<bigint>>"
    sketches = texts.withColumn(
        "sketch", map_chunks(F.col("text"), lambda: sketch_chunk, sketch_type)
    )
    return sketches.select("doc_id", "sketch.*")


def _build_shingle_sets(texts: DataFrame, nodes: DataFrame, width: int) -> DataFrame:
    """Compute ``shingles`` and set ``size`` for the given nodes only."""

    def shingle_chunk(chunk: pa.Array) -> pa.Array:
        shingles, offsets = compute_shingle_sets(chunk, width)
        return to_lists(shingles.view(np.int64), offsets)

    node_texts = texts.withColumnRenamed("doc_id", "node").join(
        nodes, "node", "left_semi"
    )
    shingles = map_chunks(F.col("text"), lambda: shingle_chunk, "array<bigint>")
    shingle_sets = node_texts.select("node", shingles.alias("shingles"))
    return shingle_sets.withColumn("size", F.size("shingles").cast("bigint"))


def _verify_pairs(
    pairs: DataFrame, shingle_sets: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Keep the (``node``, ``pivot``) pairs whose exact Jaccard similarity meets the threshold."""
    pivot_sets = shingle_sets.toDF("pivot", "pivot_shingles", "pivot_size")
    joined = pairs.distinct().join(shingle_sets, "node").join(pivot_sets, "pivot")
    overlap = F.array(F.size(F.array_intersect("shingles", "pivot_shingles")))
    sizes = F.col("size"), F.col("pivot_size")
    is_match = F.exists(overlap, lambda count: config.is_reached(count, *sizes))
    return joined.where(is_match).select("node", "pivot")


def _with_component(df: DataFrame, components: DataFrame) -> DataFrame:
    joined = df.drop("component").join(components, "node", "left")
    return joined.withColumn("component", F.coalesce("component", "node"))


def _assign_bucket_pivots(nodes: DataFrame) -> DataFrame:
    """Use each ``bucket``'s minimum node as its ``pivot`` and pair it with every other ``node``."""
    members = nodes.select("node", F.explode("buckets").alias("bucket"))
    buckets = members.groupBy("bucket").agg(
        F.min("node").alias("pivot"), F.count("*").alias("n")
    )
    shared_buckets = buckets.where(F.col("n") > 1).drop("n")
    return lookup_join(members, shared_buckets, ["bucket"]).where(
        F.col("node") != F.col("pivot")
    )


def _find_unresolved_nodes(pivot_pairs: DataFrame, components: DataFrame) -> DataFrame:
    """Find non-pivot nodes that share a bucket with a non-pivot node from another component."""
    labelled = _with_component(pivot_pairs, components)
    is_mixed = (F.min("component") < F.max("component")).alias("is_mixed")
    mixed_buckets = labelled.groupBy("bucket").agg(is_mixed).where("is_mixed")
    return (
        lookup_join(pivot_pairs, mixed_buckets, ["bucket"], "left_semi")
        .select("node")
        .distinct()
    )


def _build_prefix_index(shingle_sets: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Index each node by every shingle that could be the rarest one it shares with a match.

    ``room`` is the upper bound on the overlap in that case: the shingle plus all more frequent ones.
    """
    keyed_sets = shingle_sets.withColumn("set_key", F.xxhash64("shingles"))
    postings = keyed_sets.select(
        "node", "set_key", "size", F.explode("shingles").alias("bucket")
    )
    shared_shingles = postings.groupBy("bucket").count().where(F.col("count") > 1)
    by_frequency_desc = Window.partitionBy("node", "set_key").orderBy(
        F.desc("count"), "bucket"
    )
    max_overlap = F.row_number().over(by_frequency_desc).cast("bigint")
    entries = lookup_join(postings, shared_shingles, ["bucket"]).withColumn(
        "room", max_overlap
    )
    can_match = config.is_reached(F.col("room"), F.col("size"), F.col("room"))
    return entries.where(can_match).select("bucket", "node", "size", "room")


def _filter_linkable_entries(
    entries: DataFrame, components: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Keep the index entries that could match within a bucket spanning multiple components.

    In a matching pair, the smaller node's overlap bound must meet the threshold against a set of
    its own size, and the larger node's bound must meet it against the smallest such node.
    """
    max_overlap, size = F.col("room"), F.col("size")
    labelled = _with_component(entries, components)
    component_stats = labelled.groupBy("bucket", "component").agg(
        F.count("*").alias("members"),
        F.min(F.when(config.is_reached(max_overlap, size, size), size)).alias(
            "least_size"
        ),
    )
    bucket_stats = component_stats.groupBy("bucket").agg(
        F.count("*").alias("groups"),
        F.min("least_size").alias("least_size"),
        F.max(F.struct("members", "component")).component.alias("largest"),
    )
    is_outside_largest = (F.col("component") != F.col("largest")).alias("is_outsider")
    return (
        lookup_join(labelled, bucket_stats.where(F.col("groups") > 1), ["bucket"])
        .where(config.is_reached(max_overlap, size, F.col("least_size")))
        .select("bucket", "node", "size", "room", "component", is_outside_largest)
    )


def _select_pivots(entries: DataFrame, max_outside_pivots: int) -> DataFrame:
    """Select each bucket's pivots: one from its largest component and several from outside it.

    Nodes with the fewest rare shingles are preferred. The first pivot is the most likely to match
    other nodes, and the bucket is resolved once the outside nodes are exhausted.
    """
    num_rarer_shingles = F.col("size") - F.col("room")
    rank = F.row_number().over(
        Window.partitionBy("bucket").orderBy(num_rarer_shingles, "node", "size")
    )

    def select_top_k(condition: Column, k: int) -> DataFrame:
        ranked = entries.where(condition).withColumn("rank", rank)
        return ranked.where(F.col("rank") <= k).drop("rank")

    is_outside_largest = F.col("is_outsider")
    return select_top_k(~is_outside_largest, 1).union(
        select_top_k(is_outside_largest, max_outside_pivots)
    )


def _generate_candidate_pairs(
    entries: DataFrame, pivots: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Pair pivots with same-bucket nodes of other components if the overlap bound allows a match."""
    joined = entries.alias("own").join(pivots.alias("other"), "bucket")
    max_overlap = F.least("own.room", "other.room")
    can_match = config.is_reached(max_overlap, F.col("own.size"), F.col("other.size"))
    is_cross_component = F.col("own.component") != F.col("other.component")
    return joined.where(is_cross_component & can_match).select(
        "own.node", F.col("other.node").alias("pivot")
    )


def _merge_linked_groups(
    shingle_sets: DataFrame, components: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Merge components that are connected by any matching pair of the given shingle sets."""
    entries = materialize_as_table(_build_prefix_index(shingle_sets, config))
    for num_pivots in chain(_FIRST_PIVOTS, repeat(_MOST_PIVOTS)):
        entries = materialize_as_table(
            _filter_linkable_entries(entries, components, config)
        )
        if entries.isEmpty():
            break
        pivots = measured(_select_pivots(entries, num_pivots))
        edges = _verify_pairs(
            _generate_candidate_pairs(entries, pivots, config), shingle_sets, config
        )
        components = find_connected_components(edges.union(components))
        entries = entries.join(pivots, ["bucket", "node", "size", "room"], "left_anti")
    return components


def _find_components(
    texts: DataFrame, nodes: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Find the connected ``component`` of every ``node`` with at least one edge."""
    pivot_pairs = materialize_as_table(_assign_bucket_pivots(nodes))
    candidates = pivot_pairs.select(
        F.explode(F.array("node", "pivot")).alias("node")
    ).distinct()
    shingle_sets = materialize_as_table(
        _build_shingle_sets(texts, measured(candidates), config.shingle_words)
    )
    components = find_connected_components(
        _verify_pairs(pivot_pairs.select("node", "pivot"), shingle_sets, config)
    )
    unresolved = measured(_find_unresolved_nodes(pivot_pairs, components))
    if unresolved.isEmpty():
        return components
    return _merge_linked_groups(
        materialize_as_table(shingle_sets.join(unresolved, "node", "left_semi")),
        components,
        config,
    )


def group_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Cluster near-duplicates, returning ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` per row.

    The component id is the minimum integer id in the connected component, and that document is the
    one kept. Words are split on ASCII whitespace, A to Z are lowercased, and shingles are compared
    by 64-bit hash. Texts are never truncated, and one shorter than a shingle forms a single shingle.

    Null and blank texts have no shingles and never match. Rows with a null id never match either,
    and are kept. Rows with the same id count as one document, which can match on any of its texts,
    and all of them are returned. Empty input produces an empty result, and other columns are ignored.
    """
    texts = docs.select(F.col("doc_id").cast("bigint"), "text")
    sketches = materialize_as_table(_compute_sketches(texts, config))
    can_match = (F.col("size") > 0) & F.isnotnull("doc_id")
    by_fingerprint = sketches.where(can_match).groupBy("fingerprint")
    nodes = materialize_as_table(
        by_fingerprint.agg(
            F.min("doc_id").alias("node"), F.first("buckets").alias("buckets")
        )
    )

    labelled = _with_component(
        nodes.drop("buckets"), _find_components(texts, nodes, config)
    )
    component = F.when(can_match, F.col("component")).otherwise(F.col("doc_id"))
    return lookup_join(sketches, labelled, ["fingerprint"], "left").select(
        "doc_id",
        F.col("size").alias("n_shingles"),
        component.alias("component_id"),
        component.eqNullSafe(F.col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the rows that :func:`group_near_duplicates` marks as kept, unchanged.

    Rows that share a kept id are deduplicated, using a hash of all columns as the tiebreaker.
    """
    id_col = unique_column_name(docs, "id")
    rank_col = unique_column_name(docs, "rank")
    by_id = group_near_duplicates(docs, config).groupBy(F.col("doc_id").alias(id_col))
    id_stats = by_id.agg(F.every("kept").alias("kept"), F.count("*").alias("copies"))
    flagged_ids = materialize_as_table(
        id_stats.where(~F.col("kept") | (F.col("copies") > 1))
    )
    join_condition = F.col("doc_id") == F.col(id_col)
    unique_docs = docs.join(
        measured(flagged_ids.select(id_col)), join_condition, "left_anti"
    )

    duplicate_ids = flagged_ids.where("kept").select(id_col)
    if duplicate_ids.isEmpty():
        return unique_docs
    duplicate_docs = docs.join(measured(duplicate_ids), join_condition, "left_semi")
    hashed = duplicate_docs.withColumn(
        rank_col, F.xxhash64(F.struct("*").cast("string"))
    )
    by_hash = Window.partitionBy("doc_id").orderBy(rank_col)
    ranked = hashed.withColumn(rank_col, F.row_number().over(by_hash))
    return unique_docs.union(ranked.where(F.col(rank_col) == 1).drop(rank_col))
