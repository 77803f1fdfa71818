"""Message log backed by a Kafka topic or by a Parquet table with the same columns."""

from __future__ import annotations

import json
from collections.abc import Mapping
from dataclasses import dataclass, field
from urllib.parse import parse_qs, urlsplit

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from railhouse.functions.times import from_micros, to_micros
from railhouse.schemas import LOG_SCHEMA, MESSAGES_SCHEMA
from railhouse.sources.tables import AppendTable, WriteId

DEFAULT_TOPIC = "live_trains"

Offsets = Mapping[int, int]

# Kafka's codes for the CreateTime timestamp type and the earliest offset.
_CREATE_TIME_TYPE = 0
_EARLIEST_OFFSET = -2
# Spark cannot set a Kafka record's timestamp, so it is sent in a header, in microseconds.
_TIME_HEADER = "message_timestamp"
# monotonically_increasing_id() stores the row index within a partition in its lower 33 bits.
_ROW_INDEX_MASK = (1 << 33) - 1


@dataclass(frozen=True)
class OffsetRange:
    """Per-partition offset bounds, from ``start`` (inclusive) to ``end`` (exclusive).

    A partition missing from ``start`` or ``end`` is unbounded on that side.
    """

    start: Offsets = field(default_factory=dict)
    end: Offsets = field(default_factory=dict)

    def select(self, df: DataFrame) -> DataFrame:
        """Filter to this range. Each exact bound has a loose one for Parquet predicate pushdown."""
        partition = F.col("msg_partition")
        offset = F.col("msg_offset")
        if self.start:
            pushdown_filter = (offset >= min(self.start.values())) | ~partition.isin(
                *self.start
            )
            exact_filter = offset >= _offset_for_partition(self.start, partition)
            df = df.where(pushdown_filter & F.coalesce(exact_filter, F.lit(True)))
        if self.end:
            pushdown_filter = (offset < max(self.end.values())) | ~partition.isin(
                *self.end
            )
            exact_filter = offset < _offset_for_partition(self.end, partition)
            df = df.where(pushdown_filter & F.coalesce(exact_filter, F.lit(True)))
        return df


WHOLE_LOG = OffsetRange()


def _offset_for_partition(offsets: Offsets, partition: Column) -> Column:
    """Look up a partition's offset, returning null if it has none."""
    offset_map = F.map_from_arrays(F.lit(list(offsets)), F.lit(list(offsets.values())))
    return F.try_element_at(offset_map.cast("map<int, bigint>"), partition)


class ParquetLog:
    """A Parquet-backed log. ``schema`` may include extra columns written by the publisher."""

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType = LOG_SCHEMA
    ) -> None:
        self._table = AppendTable(spark, path, schema)
        self._last_write: WriteId | None = None
        self._next_offsets: dict[int, int] = {}

    def read(self, offsets: OffsetRange = WHOLE_LOG) -> DataFrame:
        return offsets.select(self._table.read())

    def read_stream(self, batch_limit: int | None = None) -> DataFrame:
        return self._table.read_stream(batch_limit)

    def holds(self, write_id: WriteId) -> bool:
        return self._table.holds(write_id)

    def publish(self, messages_df: DataFrame, write_id: WriteId) -> None:
        """Append unkeyed messages exactly once. Concurrent publishers are not supported.

        Each Spark partition maps to one log partition and continues from its last offset.
        Columns other than ``message_timestamp`` and ``json_value`` are stored as extra columns.
        """
        if self.holds(write_id):
            return
        self._next_offsets |= self._ends_of_partitions()
        start_offset = _offset_for_partition(self._next_offsets, F.spark_partition_id())
        row_index = F.monotonically_increasing_id().bitwiseAND(_ROW_INDEX_MASK)
        records_df = messages_df.select(
            (row_index + F.zeroifnull(start_offset)).alias("msg_offset"),
            F.spark_partition_id().alias("msg_partition"),
            F.lit(DEFAULT_TOPIC).alias("topic"),
            F.lit(None).cast("binary").alias("msg_key"),
            F.col("json_value").cast("binary").alias("msg_value"),
            "message_timestamp",
            F.lit(_CREATE_TIME_TYPE).alias("timestamp_type"),
            *(
                name
                for name in messages_df.columns
                if name not in MESSAGES_SCHEMA.names
            ),
        )
        self._table.append(records_df, write_id)
        self._last_write = write_id

    def _ends_of_partitions(self) -> Offsets:
        """Return the next offset per partition. A running publisher scans only its last write."""
        if not self._table.exists():
            return {}
        last_write_id = self._last_write
        records_df = (
            self._table.read_write(last_write_id)
            if last_write_id
            else self._table.read()
        )
        return dict(
            records_df.groupBy("msg_partition").agg(F.max("msg_offset") + 1).collect()
        )


@dataclass(frozen=True)
class KafkaLog:
    """A Kafka-backed log. Requires Spark's Kafka connector on the classpath.

    Seeking requires a starting offset for every partition. If the partition count (``partitions``)
    is not set, an offset range is read by scanning from the beginning of the topic and filtering.
    """

    spark: SparkSession
    servers: str
    topic: str = DEFAULT_TOPIC
    partitions: int | None = None
    connector: str = "kafka"

    def read(self, offsets: OffsetRange = WHOLE_LOG) -> DataFrame:
        reader = self.spark.read.format(self.connector).options(
            **self._options(offsets.start)
        )
        return offsets.select(_from_kafka_columns(reader.load()))

    def read_stream(self, batch_limit: int | None = None) -> DataFrame:
        reader = self.spark.readStream.format(self.connector).options(
            **self._options({})
        )
        if batch_limit:
            reader = reader.option("maxOffsetsPerTrigger", batch_limit)
        return _from_kafka_columns(reader.load())

    def holds(self, write_id: WriteId) -> bool:
        """Always return False, as Kafka does not track write IDs."""
        return False

    def publish(self, messages_df: DataFrame, write_id: WriteId) -> None:
        """Publish unkeyed messages at least once. Kafka assigns their partitions and offsets."""
        micros = to_micros(F.col("message_timestamp")).cast("string").cast("binary")
        header = F.struct(F.lit(_TIME_HEADER).alias("key"), micros.alias("value"))
        value = F.col("json_value").cast("binary")
        records_df = messages_df.select(
            value.alias("value"), F.array(header).alias("headers")
        )
        options = {"kafka.bootstrap.servers": self.servers, "topic": self.topic}
        records_df.write.format(self.connector).options(**options).mode("append").save()

    def _options(self, start: Offsets) -> dict[str, str]:
        starting_offsets = "earliest"
        if start and self.partitions:
            offsets = {
                partition: start.get(partition, _EARLIEST_OFFSET)
                for partition in range(self.partitions)
            }
            starting_offsets = json.dumps({self.topic: offsets})
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.topic,
            "startingOffsets": starting_offsets,
            "includeHeaders": "true",
            # Split skewed Kafka partitions into offset ranges so multiple tasks can read them.
            "minPartitions": str(self.spark.sparkContext.defaultParallelism),
        }


def _from_kafka_columns(df: DataFrame) -> DataFrame:
    time_header = F.get(
        F.filter("headers", lambda header: header["key"] == _TIME_HEADER), 0
    )
    header_micros = time_header["value"].cast("string").try_cast("bigint")
    return df.select(
        F.col("offset").alias("msg_offset"),
        F.col("partition").alias("msg_partition"),
        "topic",
        F.col("key").alias("msg_key"),
        F.col("value").alias("msg_value"),
        from_micros(F.coalesce(header_micros, F.unix_micros("timestamp"))).alias(
            "message_timestamp"
        ),
        F.col("timestampType").alias("timestamp_type"),
    )


MessageLog = ParquetLog | KafkaLog


def open_log(spark: SparkSession, location: str) -> MessageLog:
    """Open the log at ``kafka://host:port[,host:port]/topic[?partitions=N]`` or a Parquet path."""
    url = urlsplit(str(location))
    if url.scheme != "kafka":
        return ParquetLog(spark, location)
    partitions = parse_qs(url.query).get("partitions")
    topic = url.path.strip("/") or DEFAULT_TOPIC
    return KafkaLog(
        spark, url.netloc, topic, int(partitions[0]) if partitions else None
    )
