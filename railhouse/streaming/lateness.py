"""Detect messages that reach the log long after their timestamp.

A partition's *high watermark* is its maximum timestamp so far. Keyed state would route each
partition through a single task, so the high watermarks are stored in a small table and each batch
is scanned in slices.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from railhouse.functions.times import minutes, whole_seconds
from railhouse.layout import nullable_struct
from railhouse.operators.ordered import OrderedGroups
from railhouse.schemas import INTEGER, LOG_POSITION, LONG, TIME
from railhouse.sources.keyed import KeyedTable
from railhouse.sources.tables import AppendTable, WriteId
from railhouse.streaming.stream import Stream

# A message is late if it is more than this far behind its partition's high watermark.
LATE_THRESHOLD_MINUTES = 60

LATE_MESSAGES_SCHEMA = nullable_struct(
    msg_partition=INTEGER,
    msg_offset=LONG,
    message_timestamp=TIME,
    high_mark=TIME,
    late_seconds=LONG,
)
_HIGH_WATERMARKS_SCHEMA = nullable_struct(msg_partition=INTEGER, message_timestamp=TIME)


def late_messages_table(spark: SparkSession, path: str) -> AppendTable:
    return AppendTable(spark, path, LATE_MESSAGES_SCHEMA)


def find_late_records(records: DataFrame) -> DataFrame:
    """Return the late records. A record with a null offset sorts first in its partition."""
    partitions = OrderedGroups.of(records, ["msg_partition"], ["msg_offset"])
    df = partitions.with_max_before("high_mark", F.col("message_timestamp")).rows
    late_records = df.where(
        F.col("high_mark") - F.col("message_timestamp")
        > minutes(LATE_THRESHOLD_MINUTES)
    )
    return late_records.withColumn(
        "late_seconds", whole_seconds("message_timestamp", "high_mark")
    )


def start_late_messages(stream: Stream, table_path: str) -> StreamingQuery:
    """Append late messages to a side table. Batches must arrive in offset order per partition."""
    late_table = late_messages_table(stream.spark, table_path)
    watermarks = KeyedTable(
        stream.spark,
        stream.state_path("marks"),
        _HIGH_WATERMARKS_SCHEMA,
        ["msg_partition"],
    )

    def process_batch(batch: DataFrame, write_id: WriteId) -> None:
        combined = batch.unionByName(
            watermarks.read_or_empty(), allowMissingColumns=True
        )
        # Advance the high watermarks last: a replay either sees them unchanged or has nothing to append.
        late_table.append(find_late_records(combined), write_id)
        max_timestamp = F.max("message_timestamp").alias("message_timestamp")
        watermarks.replace(
            combined.groupBy("msg_partition").agg(max_timestamp), write_id
        )

    timestamps = stream.records().select(*LOG_POSITION, "message_timestamp")
    return stream.for_each_batch(timestamps, process_batch)
