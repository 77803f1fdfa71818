"""Feed delivery checks: failed fetches, outages, missing messages and stale versions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railhouse.functions.logic import all_not_null, total
from railhouse.functions.times import minutes, floor_to_interval, whole_seconds
from railhouse.operators.messages import parse_messages
from railhouse.operators.ordered import OrderedGroups
from railhouse.operators.responses import PUBLISHED, validate_responses
from railhouse.operators.skew import spread
from railhouse.schemas import LOG_POSITION, RUN_KEY
from railhouse.scratch import checkpoint


def find_failure_streaks(responses_df: DataFrame) -> DataFrame:
    """Return each streak of consecutive failed fetches and its recovery time, if any.

    An empty array counts as a successful response.
    """
    order_cols = ("fetched_at", "fetch_id")
    is_success = F.col("outcome").isin(PUBLISHED, "empty_array")
    fetches_df = checkpoint(
        validate_responses(spread(responses_df)).select(*order_cols, "outcome")
    )
    ordered_fetches = OrderedGroups.of(fetches_df, [], order_cols)
    return (
        ordered_fetches.with_next("recovery", F.when(is_success, F.struct(*order_cols)))
        .rows.where(~is_success)
        .groupBy("recovery")
        .agg(
            F.min(F.struct(*order_cols)).alias("first"),
            F.count("*").alias("failed_calls"),
        )
        .select(
            F.col("first.fetch_id").alias("first_fetch_id"),
            F.col("first.fetched_at").alias("failing_since"),
            "failed_calls",
            F.col("recovery.fetched_at").alias("recovered_at"),
        )
    )


def compute_partition_health(log_df: DataFrame) -> DataFrame:
    """Summarize volume, missing offsets and keyed messages per log partition.

    Keyed messages are unexpected: they come from other producers.
    """
    first_offset = F.min("msg_offset")
    last_offset = F.max("msg_offset")
    message_count = F.count("*")
    return log_df.groupBy("msg_partition").agg(
        message_count.alias("messages"),
        total(F.length("msg_value")).alias("value_bytes"),
        first_offset.alias("first_offset"),
        last_offset.alias("last_offset"),
        (last_offset - first_offset + 1 - message_count).alias("missing_offsets"),
        F.count("msg_key").alias("keyed_messages"),
        F.max("message_timestamp").alias("newest_message"),
    )


def find_message_gaps(log_df: DataFrame, threshold_minutes: int = 15) -> DataFrame:
    """Find gaps longer than the threshold between consecutive messages, across all partitions.

    Timestamps are bucketed by the threshold. A longer gap cannot fit inside one bucket, so only
    each bucket's first and last timestamps are compared.
    """
    buckets_df = log_df.groupBy(
        floor_to_interval("message_timestamp", threshold_minutes)
    ).agg(
        F.min("message_timestamp").alias("gap_end"),
        F.max("message_timestamp").alias("last"),
    )
    ordered_buckets = OrderedGroups.of(
        buckets_df.select("gap_end", "last"), [], ["gap_end"]
    )
    gaps_df = ordered_buckets.with_previous("gap_start", F.col("last")).rows
    return gaps_df.where(
        F.col("gap_end") - F.col("gap_start") > minutes(threshold_minutes)
    ).select(
        "gap_start",
        "gap_end",
        whole_seconds("gap_start", "gap_end").alias("gap_seconds"),
    )


def find_stale_versions(messages_df: DataFrame) -> DataFrame:
    """Find messages with a lower version than one sent for the same run at an earlier timestamp."""
    fields = [*RUN_KEY, "train_version"]
    trains_df = checkpoint(
        parse_messages(messages_df, fields).where(all_not_null(*fields))
    )
    # Versions ascend within a timestamp, so a higher preceding version has an earlier timestamp.
    order_cols = ["message_timestamp", "train_version", *LOG_POSITION]
    history = OrderedGroups.of(trains_df, RUN_KEY, order_cols)
    versions_df = history.with_max_before("newest_version", F.col("train_version")).rows
    return versions_df.where(F.col("train_version") < F.col("newest_version"))
