"""Exact top-k search by inner product, using histograms instead of sorting.

Queries and candidates are packed into blocks, and tasks score one *tile* (a query block and a
candidate block) at a time. The full score matrix is never shuffled. Each pass sums a histogram per
query over all tiles and narrows the search to the bin that contains the query's kth score. Once a
bin covers a single value, a final pass keeps the scores at or above it.
"""

from __future__ import annotations

import io
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from railhouse.llm.arrays import (
    lengths_to_offsets,
    get_row_indices,
    get_element_positions,
)
from railhouse.operators.skew import broadcast_if_small
from railhouse.scratch import materialize_as_table

# A histogram has 2 ** _BIN_BITS bins, so each pass resolves this many more bits of the kth score.
_BIN_BITS = 8
# Number of scores that a task holds in memory at once.
_SCORES_PER_STRIP = 2**18
# Number of candidate blocks that share one replica of a query block.
_BLOCKS_PER_STRIPE = 16
_MAX_SCORE = 2**61

_BLOCK_SCHEMA = "ids binary, vectors binary, largest_norm double"


def quantize(vector: Column, scale: int) -> Column:
    """Return ``floor(scale * x)`` for each component, or null if any is null, infinite or NaN."""
    is_finite = F.forall(vector, lambda x: F.abs(x) < math.inf)
    return F.when(
        is_finite, F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    )


def _to_bytes(values: np.ndarray) -> bytes:
    """Serialize integers in NumPy's file format, using the narrowest dtype that fits them."""
    signed_bound = min(int(values.min(initial=0)), ~int(values.max(initial=0)))
    buffer = io.BytesIO()
    np.save(buffer, values.astype(np.min_scalar_type(signed_bound)))
    return buffer.getvalue()


def _from_bytes(serialized: pa.Scalar) -> np.ndarray:
    return np.load(io.BytesIO(serialized.as_py()))


def _pack_block(table: pa.Table) -> dict[str, list]:
    """Pack rows into one block, with ids in ascending order and zero-padded vectors."""
    table = table.sort_by("id")
    vectors = table["vector"].combine_chunks()
    lengths = vectors.value_lengths().to_numpy()
    offsets = lengths_to_offsets(lengths)
    matrix = np.zeros((len(table), lengths.max()), np.int64)
    matrix[get_row_indices(offsets), get_element_positions(offsets)] = (
        vectors.flatten().to_numpy()
    )
    return {
        "ids": [_to_bytes(table["id"].to_numpy())],
        "vectors": [_to_bytes(matrix)],
        "largest_norm": [np.linalg.norm(matrix.astype(np.float64), axis=1).max()],
    }


def _select_valid_vectors(df: DataFrame) -> DataFrame:
    """Select ``id`` and ``vector`` without nulls. The explode avoids recomputing each vector."""
    vector = F.explode(F.array(F.col("vector").cast("array<bigint>"))).alias("vector")
    vectors_df = df.select(F.col("vec_id").cast("bigint").alias("id"), vector)
    return vectors_df.where(F.isnotnull("id") & F.forall("vector", F.isnotnull))


def _build_candidate_blocks(candidates: DataFrame, block_rows: int) -> DataFrame:
    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), block_rows):
                yield pa.record_batch(
                    _pack_block(pa.table(batch.slice(start, block_rows)))
                )

    return materialize_as_table(
        _select_valid_vectors(candidates).mapInArrow(pack_batches, _BLOCK_SCHEMA)
    )


def _build_query_blocks(queries: DataFrame, num_blocks: int) -> DataFrame:
    def pack_group(table: pa.Table) -> pa.Table:
        return pa.table(
            {"block": table["block"][:1], "queries": [len(table)], **_pack_block(table)}
        )

    bucketed_df = _select_valid_vectors(queries).withColumn(
        "block", F.pmod(F.xxhash64("id"), F.lit(num_blocks))
    )
    schema = f"block bigint, queries bigint, {_BLOCK_SCHEMA}"
    return materialize_as_table(
        bucketed_df.groupBy("block").applyInArrow(pack_group, schema)
    )


@dataclass(frozen=True)
class _TileScanner:
    """Scores tiles on the executors. No score exceeds ``bound`` in absolute value.

    A tile has ``floors``: for each query, the lower bound of the bin that contains its kth score.
    """

    k: int
    bound: int
    skip_own_id: bool

    def _strips(self, batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        """Yield each query chunk's block, positions, ids, lower bounds, candidate ids and scores."""
        # Float multiplication is fastest, and is exact as long as every sum fits the mantissa.
        dtype = (
            np.float32
            if self.bound < 2**24
            else np.float64 if self.bound < 2**53 else np.int64
        )
        for tile in (tile for batch in batches for tile in batch.to_struct_array()):
            queries = _from_bytes(tile["query_vectors"])
            candidates = _from_bytes(tile["vectors"])
            dim = min(queries.shape[1], candidates.shape[1])
            queries = queries[:, :dim].astype(dtype)
            candidates = candidates[:, :dim].astype(dtype)
            query_ids, candidate_ids = (
                _from_bytes(tile[n]).astype(np.int64) for n in ("query_ids", "ids")
            )
            block = tile["block"].as_py()
            lower_bounds = tile["floors"].values.to_numpy()
            num_strips = math.ceil(len(queries) * len(candidates) / _SCORES_PER_STRIP)
            for positions in np.array_split(np.arange(len(queries)), num_strips):
                scores = (queries[positions] @ candidates.T).astype(np.int64)
                if self.skip_own_id:
                    scores[query_ids[positions, None] == candidate_ids] = (
                        -self.bound - 1
                    )
                yield block, positions, query_ids[positions], lower_bounds[
                    positions, None
                ], candidate_ids, scores

    def histograms(self, tiles: DataFrame, shift: int) -> DataFrame:
        """Count scores per tile and query, in bins of width ``2 ** shift`` from the lower bound.

        An overflow bin counts all higher scores. Bins below a tile's local kth score cannot contain
        the global one and are pruned. The first bin's count is set to ``k`` to handle queries with
        fewer than ``k`` candidates.
        """
        num_bins = 2**_BIN_BITS

        def count_scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for block, positions, _, lower_bounds, _, scores in self._strips(batches):
                bin_indices = np.clip((scores - lower_bounds) >> shift, -1, num_bins)
                bin_indices += 1 + (num_bins + 2) * np.arange(len(positions))[:, None]
                counts = np.bincount(
                    bin_indices.ravel(), minlength=(num_bins + 2) * len(positions)
                )
                counts = counts.reshape(-1, num_bins + 2)[:, 1:]
                counts[:, 0] = self.k
                counts_above = counts.sum(axis=1, keepdims=True) - counts.cumsum(axis=1)
                rows, bins = np.nonzero((counts > 0) & (counts_above < self.k))
                arrays = [
                    positions[rows],
                    lower_bounds[rows, 0] + (bins << shift),
                    counts[rows, bins],
                ]
                names = ["block", "place", "floor", "scores"]
                yield pa.record_batch([np.full(len(rows), block), *arrays], names)

        return tiles.mapInArrow(
            count_scores, "block bigint, place bigint, floor bigint, scores bigint"
        )

    def survivors(self, tiles: DataFrame) -> DataFrame:
        """Keep scores above each lower bound, plus each tile's ``k`` ties with the smallest ids."""

        def filter_scores(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for (
                block,
                positions,
                query_ids,
                lower_bounds,
                candidate_ids,
                scores,
            ) in self._strips(batches):
                rows, columns = np.nonzero(scores >= lower_bounds)
                is_tie = scores[rows, columns] == lower_bounds[rows, 0]
                tie_offsets = lengths_to_offsets(is_tie)
                keep_mask = ~is_tie | (
                    tie_offsets[:-1] - tie_offsets[np.searchsorted(rows, rows)] < self.k
                )
                rows = rows[keep_mask]
                columns = columns[keep_mask]
                arrays = [
                    positions[rows],
                    query_ids[rows],
                    candidate_ids[columns],
                    scores[rows, columns],
                ]
                names = ["block", "place", "query_id", "vec_id", "score"]
                yield pa.record_batch([np.full(len(rows), block), *arrays], names)

        schema = (
            "block bigint, place bigint, query_id bigint, vec_id bigint, score bigint"
        )
        return tiles.mapInArrow(filter_scores, schema)


def _refine_lower_bounds(histograms: DataFrame, k: int) -> DataFrame:
    """Return, per block, each query's highest bin start with at least ``k`` scores at or above it."""
    totals = histograms.groupBy("block", "place", "floor").agg(
        F.sum("scores").alias("scores")
    )
    descending_window = Window.partitionBy("block", "place").orderBy(F.desc("floor"))
    return (
        totals.withColumn("reaching", F.sum("scores").over(descending_window))
        .where(F.col("reaching") >= k)
        .groupBy("block", "place")
        .agg(F.max("floor").alias("floor"))
        .groupBy("block")
        .agg(
            F.sort_array(F.collect_list(F.struct("place", "floor")))["floor"].alias(
                "floors"
            )
        )
    )


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    *,
    skip_own_id: bool = True,
    block_rows: int = 4096,
) -> DataFrame:
    """Return each query's top ``k`` candidates as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs have an integer ``vec_id`` and a ``vector`` of integers; see :func:`quantize`. Ranks
    start at 1, and ties go to the smaller id. With ``skip_own_id``, candidates with the query's id
    are excluded.

    Rows with a null id, vector or component are dropped. Shorter vectors are zero-padded. Neither
    queries nor candidates are deduplicated. A query with fewer than ``k`` candidates returns them
    all, so an empty input gives an empty result. Other columns are ignored. Raises ``ValueError``
    if vector norms are so large that scores could exceed 61 bits.
    """
    num_query_blocks = queries.count() // block_rows + 1
    query_blocks = _build_query_blocks(queries, num_query_blocks)
    candidate_blocks = _build_candidate_blocks(candidates, block_rows)
    max_norm = F.zeroifnull(F.max("largest_norm"))
    total_bytes = F.zeroifnull(F.sum(F.octet_length("vectors") + 16 * F.col("queries")))
    query_norm, query_bytes = query_blocks.agg(max_norm, total_bytes).first()
    candidate_norm, num_candidate_blocks = candidate_blocks.agg(
        max_norm, F.count("*")
    ).first()
    # Cauchy-Schwarz bound, with a margin for rounding error in the norms.
    bound = math.ceil(query_norm * candidate_norm * (1 + 1e-9))
    if bound > _MAX_SCORE:
        raise ValueError(
            "The vectors are too long for their inner products to fit 64-bit integers"
        )

    num_stripes = num_candidate_blocks // _BLOCKS_PER_STRIPE + 1
    striped_candidates = candidate_blocks.withColumn(
        "stripe", F.pmod(F.xxhash64("ids"), F.lit(num_stripes))
    )
    block = F.explode(F.sequence(F.lit(0), F.lit(num_query_blocks - 1))).alias("block")
    replicated_candidates = striped_candidates.select("ids", "vectors", "stripe", block)

    def build_tiles(lower_bounds: DataFrame) -> DataFrame:
        replicated_queries = query_blocks.join(lower_bounds, "block").select(
            "block",
            "floors",
            F.col("ids").alias("query_ids"),
            F.col("vectors").alias("query_vectors"),
            F.explode(F.sequence(F.lit(0), F.lit(num_stripes - 1))).alias("stripe"),
        )
        hinted_queries = broadcast_if_small(
            replicated_queries, query_bytes * num_stripes
        )
        return replicated_candidates.join(hinted_queries, ["block", "stripe"])

    scanner = _TileScanner(k, bound, skip_own_id)
    initial_bounds = F.array_repeat(
        F.lit(-bound).cast("bigint"), F.col("queries").cast("int")
    )
    lower_bounds = query_blocks.select("block", initial_bounds.alias("floors"))
    for shift in reversed(range(0, (2 * bound).bit_length(), _BIN_BITS)):
        lower_bounds = materialize_as_table(
            _refine_lower_bounds(
                scanner.histograms(build_tiles(lower_bounds), shift), k
            )
        )

    rank_window = Window.partitionBy("block", "place").orderBy(
        F.desc("score"), "vec_id"
    )
    ranked = scanner.survivors(build_tiles(lower_bounds)).withColumn(
        "rank", F.row_number().over(rank_window)
    )
    return ranked.where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score"
    )
