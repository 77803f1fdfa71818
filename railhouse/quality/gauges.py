"""Estimate the log's cardinality and skew in a single pass, shuffling only fixed-size sketches."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railhouse.functions.keys import key_text
from railhouse.functions.times import to_utc_date
from railhouse.operators.messages import stop_rows
from railhouse.schemas import NATURAL_KEY

# 2^14 HyperLogLog registers give a standard error of 0.8%.
_REGISTER_BITS = 14
# Pre-merge sketches in this many groups, so no single task receives one from every partition.
_MERGE_GROUPS = 64


def _with_merge_group(stops_df: DataFrame) -> DataFrame:
    return stops_df.withColumn("merge_group", F.spark_partition_id() % _MERGE_GROUPS)


def _hash_for_sketch(value: Column) -> Column:
    """Hash non-null values so that a sketch counts empty strings but still ignores nulls."""
    return F.when(value.isNotNull(), F.xxhash64(value))


def estimate_distinct_counts(messages_df: DataFrame) -> DataFrame:
    """Estimate distinct trains, stations and stops per day. The grand total row has a null day."""
    sketch_inputs = {
        "distinct_trains": F.col("train_number"),
        "distinct_stations": _hash_for_sketch(F.col("station_short_code")),
        "distinct_stops": F.xxhash64(key_text()),
    }
    sketches_df = (
        _with_merge_group(stop_rows(messages_df, NATURAL_KEY))
        .groupBy(to_utc_date("message_timestamp").alias("message_day"), "merge_group")
        .agg(
            F.count("*").alias("rows"),
            *(
                F.hll_sketch_agg(v, _REGISTER_BITS).alias(name)
                for name, v in sketch_inputs.items()
            ),
        )
    )
    return sketches_df.rollup("message_day").agg(
        F.sum("rows").alias("stop_rows"),
        *(
            F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
            for name in sketch_inputs
        ),
    )


def find_heavy_hitters(messages_df: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find the trains and stations with at least ``min_share`` of all stop rows.

    Uses frequent-item sketches. The count error is less than a quarter of that share, so no
    qualifying key is missed and no key with less than half of that share is returned.
    """
    key_cols = {"train": "train_number", "station": "station_short_code"}
    threshold = 0.75 * min_share
    # A sketch tracking m items has a count error of at most 3.5 / m of its input rows.
    max_items_tracked = F.lit(math.ceil(3.5 / (min_share - threshold)))
    top_k = F.lit(math.ceil(1 / threshold))

    def build_sketch(kind: str) -> Column:
        return F.call_function(
            "approx_top_k_accumulate", F.col(key_cols[kind]), max_items_tracked
        ).alias(kind)

    def estimate_top_items(kind: str) -> Column:
        merged_sketch = F.call_function(
            "approx_top_k_combine", F.col(kind), max_items_tracked
        )
        items = F.call_function("approx_top_k_estimate", merged_sketch, top_k)
        return items.cast(
            "array<struct<key_value:string,estimated_rows:bigint>>"
        ).alias(kind)

    top_items_df = (
        _with_merge_group(stop_rows(messages_df, key_cols.values()))
        .groupBy("merge_group")
        .agg(F.count("*").alias("rows"), *map(build_sketch, key_cols))
        .groupBy(F.lit(True))
        .agg(F.sum("rows").alias("total_rows"), *map(estimate_top_items, key_cols))
    )
    return (
        top_items_df.unpivot("total_rows", list(key_cols), "key_kind", "items")
        .select("key_kind", F.inline("items"), "total_rows")
        .where(F.col("key_value").isNotNull())
        .where(F.col("estimated_rows") >= F.col("total_rows") * threshold)
    )
