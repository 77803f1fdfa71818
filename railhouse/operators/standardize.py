"""Standardize stop rows: keep the latest row per ID and parse dates and timestamps."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from railhouse.functions.keys import key_day, key_text, stop_id
from railhouse.functions.times import parse_date, parse_time
from railhouse.schemas import (
    CONVERTED_FIELDS,
    DATE,
    KEY_DAY,
    LOG_ORDER,
    NATURAL_KEY,
    STOP_ID,
)


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Deduplicate by ``keys``, keeping the row with the greatest ``order`` values.

    Spark also applies the one-row limit map-side, so even a hot key shuffles only a single row
    per task.
    """
    window = Window.partitionBy(*keys).orderBy(*map(F.desc, order))
    ranked = df.withColumn("_recency", F.row_number().over(window))
    return ranked.where(F.col("_recency") == 1).drop("_recency")


def build_time_conversions(df: DataFrame) -> dict[str, Column]:
    """Build parse expressions for the date and time columns in ``df``; invalid values become null."""
    return {
        name: (parse_date if data_type == DATE else parse_time)(F.col(name))
        for name, data_type in CONVERTED_FIELDS.items()
        if name in df.columns
    }


def standard_rows(stops: DataFrame, order: Sequence[str] = LOG_ORDER) -> DataFrame:
    """Return the latest stop row per ID, with dates and timestamps parsed.

    The ID and key day are derived from the raw strings. Deduplication shuffles on the unhashed
    key, which keeps a train's rows together and so compresses far better than its hash. Hashing
    and parsing run only on the deduplicated rows.
    """
    latest = latest_per_key(stops.withColumn("_key", key_text()), ["_key"], order).drop(
        "_key"
    )
    return latest.withColumns(
        {STOP_ID: stop_id(), KEY_DAY: key_day(), **build_time_conversions(latest)}
    )


def convert_with_failure_counts(stops: DataFrame) -> DataFrame:
    """Parse dates and timestamps, counting each row's parse failures in ``lost_values``."""
    conversions = build_time_conversions(stops)

    def count_non_null() -> Column:
        return sum(F.col(name).isNotNull().cast("int") for name in conversions)

    converted = stops.withColumns({**conversions, "lost_values": count_non_null()})
    return converted.withColumn("lost_values", F.col("lost_values") - count_non_null())


def summarize_surrogate_keys(stops: DataFrame) -> DataFrame:
    """Return each ID's unhashed key, row count, and distinct natural key and departure date counts."""
    # Pre-aggregate duplicates so that only a few distinct key variants remain per ID.
    key_variants = stops.groupBy(*NATURAL_KEY, "departure_date").agg(
        F.count("*").alias("rows")
    )
    key_stats = (
        key_variants.withColumn("key_text", key_text())
        .repartition("key_text")
        .groupBy("key_text")
        .agg(
            F.sum("rows").alias("row_count"),
            F.count_distinct(F.struct(*NATURAL_KEY)).alias("natural_keys"),
            F.count_distinct("departure_date").alias("departure_dates"),
        )
    )
    return key_stats.select(F.sha1("key_text").alias(STOP_ID), "*")
