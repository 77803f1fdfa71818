"""Deterministically shuffle rows into shards using a Feistel permutation of the row numbers."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railhouse.llm.running_totals import with_exclusive_prefix_sum
from railhouse.operators.columns import unique_column_name

_FEISTEL_ROUNDS = 8


def feistel_permutation(index: Column, count: int, seed: int = 0) -> Column:
    """Map an index in ``range(count)`` to its position in the permutation defined by ``seed``.

    The network's domain size is the smallest perfect square of at least ``count``. Out-of-range
    results are permuted again until they are in range (cycle walking; see Black and Rogaway,
    "Ciphers with Arbitrary Finite Domains", 2002). A walk visits each out-of-range value at most
    once, which bounds its length, and only about one in ``sqrt(count)`` indices needs one.
    """
    radix = math.isqrt(max(count - 1, 0)) + 1
    modulus = F.lit(radix).cast("bigint")
    round_keys = F.array(
        *(F.xxhash64(F.lit(seed), F.lit(i)) for i in range(_FEISTEL_ROUNDS))
    )

    def apply_round(value: Column, key: Column) -> Column:
        left = F.call_function("div", value, modulus)
        right = value % modulus
        return (
            right * modulus + (left + F.pmod(F.xxhash64(right, key), modulus)) % modulus
        )

    def permute_if_out_of_range(value: Column, _: Column) -> Column:
        return F.when(value < count, value).otherwise(
            F.aggregate(round_keys, value, apply_round)
        )

    def cycle_walk(value: Column) -> Column:
        result = F.aggregate(
            F.array_repeat(value, radix * radix - count), value, permute_if_out_of_range
        )
        return F.when(value < count, value).otherwise(result)

    return F.aggregate(round_keys, index.cast("bigint"), apply_round, cycle_walk)


def assign_shards(
    df: DataFrame, num_shards: int, *, seed: int = 0, id_column: str = "doc_id"
) -> DataFrame:
    """Add each row's ``shard`` and its ``slot`` within that shard, both zero-based.

    Rows are numbered in integer id order, and the permuted numbers are assigned to shards
    round-robin. Shard sizes therefore differ by at most one row, slots are contiguous, and the
    result depends only on the rows and the seed, not on the input partitioning.

    Every row gets a unique position, regardless of its text and even if it is a duplicate. Null ids
    are numbered first, and ties are broken by a hash of all columns. Empty input gives empty
    output. Existing ``shard`` and ``slot`` columns are replaced; all others are preserved.
    """
    if num_shards < 1:
        raise ValueError("There must be at least one shard")
    index_col = unique_column_name(df, "place")
    hashed = df.withColumn(index_col, F.xxhash64(F.struct("*").cast("string")))
    numbered = with_exclusive_prefix_sum(
        hashed, index_col, F.lit(1), id_column, tie_break=F.col(index_col)
    )
    shuffled = numbered.withColumn(
        index_col, feistel_permutation(F.col(index_col), df.count(), seed)
    )
    shard = F.col(index_col) % num_shards
    slot = F.call_function("div", F.col(index_col), F.lit(num_shards))
    return shuffled.withColumns({"shard": shard.cast("int"), "slot": slot}).drop(
        index_col
    )


def write_shards(
    sharded_df: DataFrame, path: str, rows_per_file: int = 100_000
) -> None:
    """Write the output of :func:`assign_shards` as one file per ``shard=S/part=P`` partition.

    Part P contains the slots starting at ``P * rows_per_file``, in order, so multiple tasks can
    write one shard in parallel. An existing ``part`` column is replaced.
    """
    part = F.call_function("div", F.col("slot"), F.lit(rows_per_file))
    partitioned_df = sharded_df.withColumn("part", part).repartition("shard", "part")
    partitioned_df.sortWithinPartitions("shard", "part", "slot").write.parquet(
        path, partitionBy=["shard", "part"]
    )
