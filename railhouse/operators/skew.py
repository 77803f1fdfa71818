"""Partitioning and join helpers that keep tasks small when data is skewed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StringType, StructType

from railhouse.scratch import checkpoint

# Maximum number of output partitions per scan partition.
_REPARTITION_FACTOR = 8
# Below this much compressed JSON, task startup takes longer than parsing.
LEAST_TASK_BYTES = 64 * 2**10
# Upper bound on the size of a field in a row, excluding string contents.
_FIELD_BYTES = 16
BROADCAST_BYTES = 64 * 2**20
# Keys are rebroadcast for every join of every write, so their threshold is much lower.
KEY_BROADCAST_BYTES = 8 * 2**20


def _file_bytes(df: DataFrame) -> int:
    """Return a scan's input file size from JVM plan statistics, as PySpark has no public API."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def _get_task_counts(df: DataFrame) -> tuple[int, int]:
    """Return a scan's current task count and a target based on its size and the available cores."""
    num_partitions = df.rdd.getNumPartitions()
    cores = df.sparkSession.sparkContext.defaultParallelism
    target_partitions = min(
        cores, num_partitions * _REPARTITION_FACTOR, _file_bytes(df) // LEAST_TASK_BYTES
    )
    return num_partitions, max(num_partitions, target_partitions)


def spread(df: DataFrame) -> DataFrame:
    """Repartition a scan that would leave most cores idle; return large scans unchanged.

    JSON compresses so well that a file too small for Spark to split can still be slow to parse.
    """
    if df.isStreaming:
        return df
    num_partitions, target_partitions = _get_task_counts(df)
    return (
        df.repartition(target_partitions)
        if 0 < 2 * num_partitions <= target_partitions
        else df
    )


def coalesce_scan(df: DataFrame, bytes_per_task: int = 128 * 2**20) -> DataFrame:
    """Coalesce a scan into partitions of about ``bytes_per_task``, without leaving cores idle."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    target_partitions = min(
        _file_bytes(df) // bytes_per_task, df.rdd.getNumPartitions()
    )
    return spread(df).coalesce(max(cores, target_partitions))


def repartition_in_order(df: DataFrame, order: Sequence[str]) -> DataFrame:
    """Range-partition and sort a scan so rows are ordered within and across partitions."""
    _, target_partitions = _get_task_counts(df)
    return df.repartitionByRange(target_partitions or 1, *order).sortWithinPartitions(
        *order
    )


def _estimate_value_bytes(value: Column, data_type: DataType) -> Column:
    if isinstance(data_type, StructType):
        field_sizes = (
            _estimate_value_bytes(value[field.name], field.dataType)
            for field in data_type
        )
        return sum(field_sizes, F.lit(_FIELD_BYTES))
    if isinstance(data_type, StringType):
        return F.zeroifnull(F.octet_length(value)) + _FIELD_BYTES
    return F.lit(_FIELD_BYTES)


def estimate_max_bytes(df: DataFrame) -> int:
    """Estimate size in bytes as row count times the largest row. Supports scalars and structs."""
    max_row_bytes = F.max(_estimate_value_bytes(F.struct(*df.columns), df.schema))
    return df.agg(F.zeroifnull(F.count("*") * max_row_bytes)).first()[0]


def broadcast_if_small(df: DataFrame, estimated_bytes: int) -> DataFrame:
    """Add a broadcast hint if ``estimated_bytes`` is within the threshold; otherwise joins shuffle."""
    return F.broadcast(df) if estimated_bytes <= BROADCAST_BYTES else df


def measured(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` and broadcast it if its estimated size is small, to avoid join shuffles."""
    checkpointed = checkpoint(df)
    return broadcast_if_small(checkpointed, estimate_max_bytes(checkpointed))


def choose_join_strategy(keys_df: DataFrame) -> str:
    """Return the join hint for materialized or cached keys: broadcast if small, else sort-merge.

    Spark bases its own estimate on compressed file sizes and would broadcast millions of keys.
    """
    return (
        "broadcast" if estimate_max_bytes(keys_df) <= KEY_BROADCAST_BYTES else "merge"
    )


def lookup_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a potentially skewed DataFrame to a per-key ``lookup`` using null-safe equality.

    Adaptive query execution splits a skewed partition only if both sides come directly from a
    shuffle, which is not true of an aggregate on the join keys. Null-safe keys force a separate
    shuffle of the lookup. It is still broadcast instead if its measured size is small.
    """
    key_aliases = {key: f"_lookup_{key}" for key in keys}
    conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()
    ]
    return df.join(lookup.withColumnsRenamed(key_aliases), conditions, how).drop(
        *key_aliases.values()
    )
