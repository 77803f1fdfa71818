"""Deduplication of raw messages. Duplicates have the same timestamp and byte-identical payloads."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railhouse.functions.times import to_utc_date, time_literal
from railhouse.operators.ordered import OrderedGroups
from railhouse.operators.skew import lookup_join, measured
from railhouse.schemas import LANDING_SCHEMA, LOG_POSITION

# Payload prefix length: enough to include the train number and date, which distinguish trains.
_PLACEMENT_BYTES = 96


def count_duplicates(landing_df: DataFrame) -> DataFrame:
    """Return each distinct message with its UTC date and occurrence count."""
    counts = landing_df.groupBy(*LANDING_SCHEMA.names).agg(F.count("*").alias("copies"))
    return counts.select(
        *LANDING_SCHEMA.names,
        to_utc_date("message_timestamp").alias("message_day"),
        "copies",
    )


def rank_distinct(landing_df: DataFrame) -> DataFrame:
    """Deduplicate messages and add a ``message_rank`` that increases by timestamp, then payload.

    Downstream steps carry the rank instead of kilobytes of text per stop row. Sorting compares
    full payloads; the prefix is only used for partitioning, which keeps the range bounds small.
    """
    payload_prefix = F.substring(
        F.col("json_value").cast("binary"), 1, _PLACEMENT_BYTES
    )
    return (
        landing_df.select(*LANDING_SCHEMA.names)
        .distinct()
        .repartitionByRange("message_timestamp", payload_prefix)
        .sortWithinPartitions("message_timestamp", "json_value")
        .withColumn("message_rank", F.monotonically_increasing_id())
    )


def find_unlanded_messages(messages: DataFrame, landing_df: DataFrame) -> DataFrame:
    """Return log messages not yet landed. Given n duplicates with m landed, return the last n - m.

    The landing zone is read only for the log's time range, and payloads are matched by SHA-256.
    """
    timestamp = F.col("message_timestamp")
    earliest, latest = messages.agg(F.min(timestamp), F.max(timestamp)).first()
    if earliest is None:
        return messages
    join_keys = ["message_timestamp", "digest"]
    digest = F.unhex(F.sha2("json_value", 256)).alias("digest")
    landed_counts = (
        landing_df.where(
            timestamp.between(time_literal(earliest), time_literal(latest))
        )
        .groupBy(timestamp, digest)
        .agg(F.count("*").alias("held"))
    )
    joined_df = lookup_join(
        messages.select(*LOG_POSITION, timestamp, digest),
        landed_counts,
        join_keys,
        "left",
    )
    numbered_df = (
        OrderedGroups.of(joined_df, join_keys, LOG_POSITION)
        .with_row_number("copy")
        .rows
    )
    unlanded_positions = numbered_df.where(F.col("copy") > F.zeroifnull("held")).select(
        *LOG_POSITION
    )
    return messages.join(measured(unlanded_positions), list(LOG_POSITION), "left_semi")
