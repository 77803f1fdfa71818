"""Sessionize each train's messages, to detect trains that are stuck or have stopped reporting.

Without a watermark, Spark's session windows must rewrite their entire result in every batch.
Instead, each batch is merged with only the stored sessions that end late enough to be affected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from railhouse.functions.logic import all_not_null
from railhouse.functions.times import to_utc_date, minutes, floor_to_interval
from railhouse.layout import nullable_struct
from railhouse.operators.messages import parse_messages
from railhouse.schemas import LONG, TIME
from railhouse.scratch import cached
from railhouse.sources.keyed import KeyedTable, collect_distinct_days
from railhouse.sources.tables import DAY, WriteId
from railhouse.streaming.stream import Stream

# An inactivity gap longer than this ends a session.
SESSION_GAP_MINUTES = 30

SESSIONS_SCHEMA = nullable_struct(
    train_number=LONG,
    session_start=TIME,
    session_end=TIME,
    messages=LONG,
    min_version=LONG,
    max_version=LONG,
)


def sessions_table(spark: SparkSession, path: str) -> KeyedTable:
    key_columns = ["train_number", "session_start"]
    return KeyedTable(
        spark, path, SESSIONS_SCHEMA, key_columns, to_utc_date("session_end")
    )


def build_reporting_spans(messages: DataFrame) -> DataFrame:
    """Pre-aggregate each train's messages into tumbling windows too short to contain a session gap.

    This yields at most 48 rows per train per day.
    """
    return (
        parse_messages(messages, ["train_number", "train_version"])
        .where(all_not_null("train_number"))
        .groupBy(
            "train_number", floor_to_interval("message_timestamp", SESSION_GAP_MINUTES)
        )
        .agg(
            F.min("message_timestamp").alias("session_start"),
            F.max("message_timestamp").alias("session_end"),
            F.count("*").alias("messages"),
            F.min("train_version").alias("min_version"),
            F.max("train_version").alias("max_version"),
        )
        .select(*SESSIONS_SCHEMA.names)
    )


def merge_spans(spans: DataFrame) -> DataFrame:
    """Merge each train's spans or sessions that are not separated by a session gap."""
    train_window = Window.partitionBy("train_number").orderBy("session_start")
    previous_end = F.max("session_end").over(
        train_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn(
            "after_gap",
            F.col("session_start") - previous_end > minutes(SESSION_GAP_MINUTES),
        )
        .withColumn("session", F.count_if("after_gap").over(train_window))
        .groupBy("train_number", "session")
        .agg(
            F.min("session_start").alias("session_start"),
            F.max("session_end").alias("session_end"),
            F.sum("messages").alias("messages"),
            F.min("min_version").alias("min_version"),
            F.max("max_version").alias("max_version"),
        )
        .drop("session")
    )


def start_sessions(stream: Stream, table_path: str) -> StreamingQuery:
    """Maintain a table of all sessions, including open ones. A late message may merge two sessions."""
    table = sessions_table(stream.spark, table_path)

    def process_batch(batch: DataFrame, write_id: WriteId) -> None:
        with cached(build_reporting_spans(batch)) as spans:
            lower_bound = (
                (F.min("session_start") - minutes(SESSION_GAP_MINUTES))
                .cast("date")
                .cast("string")
            )
            if first_day := spans.agg(lower_bound).first()[0]:
                stored = table.read_stored().where(
                    F.col(DAY) >= F.lit(first_day).cast("date")
                )
                merged = merge_spans(stored.drop(DAY).unionByName(spans))
                table.replace(merged, write_id, collect_distinct_days(stored))

    return stream.for_each_batch(stream.messages(), process_batch)
