"""Test log reads and writes. Kafka is faked by data sources with the connector's schema."""

from __future__ import annotations

import json
import pickle
import uuid
from datetime import UTC, datetime

import pytest
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    DataSourceStreamReader,
    DataSourceWriter,
    InputPartition,
    WriterCommitMessage,
)

from railhouse.schemas import LOG_SCHEMA, LOG_POSITION
from railhouse.sources.log import KafkaLog, OffsetRange, ParquetLog, open_log
from railhouse.sources.tables import WriteId
from tests.builders import (
    append_to_log,
    timestamp_at,
    log_record,
    messages,
    collect_sorted,
)

KAFKA_SCHEMA = (
    "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, "
    "timestampType int, headers array<struct<key: string, value: binary>>"
)


@pytest.fixture(scope="module")
def echoing_connector(spark):
    """Register a source that emits its options as a single record, and return its name."""
    kafka_schema = KAFKA_SCHEMA

    class EchoReader(DataSourceReader):
        def __init__(self, options):
            self.value = json.dumps(dict(options)).encode()

        def read(self, partition):
            yield None, self.value, "trains", 1, 7, datetime(
                2024, 3, 31, 3, 30, tzinfo=UTC
            ), 0, []

    class Echo(DataSource):
        def schema(self):
            return kafka_schema

        def reader(self, schema):
            return EchoReader(self.options)

    spark.dataSource.register(Echo)
    return Echo.name()


@pytest.fixture
def folder_connector(spark, tmp_path):
    """Register a sink and streaming source that uses one file per record, and return its name."""
    kafka_schema = KAFKA_SCHEMA

    class FakeTopic(DataSourceWriter, DataSourceStreamReader):
        def __init__(self, name):
            self.name = name

        def write(self, rows):
            for row in rows:
                (tmp_path / f"{self.name}-{uuid.uuid4()}").write_bytes(
                    pickle.dumps(row)
                )
            return WriterCommitMessage()

        def initialOffset(self):
            return {"records": 0}

        def latestOffset(self):
            return {"records": len(list(tmp_path.glob(f"{self.name}-*")))}

        def partitions(self, start, end):
            return [InputPartition(0)]

        def read(self, partition):
            for offset, path in enumerate(tmp_path.glob(f"{self.name}-*")):
                row = pickle.loads(path.read_bytes())
                yield None, row.value, self.name, 0, offset, datetime.now(
                    UTC
                ), 0, row.headers

    class Folder(DataSource):
        def schema(self):
            return kafka_schema

        def writer(self, schema, overwrite):
            return FakeTopic(self.options["topic"])

        def streamReader(self, schema):
            return FakeTopic(self.options["subscribe"])

    spark.dataSource.register(Folder)
    return Folder.name()


def test_offset_range_applies_per_partition(spark, tmp_path):
    records = (
        log_record(offset, None, 0, part) for part in range(3) for offset in range(3)
    )
    log = ParquetLog(spark, append_to_log(tmp_path, *records))
    range_df = log.read(OffsetRange(start={0: 2, 1: 1}, end={1: 2}))
    assert collect_sorted(range_df, *LOG_POSITION) == [
        (0, 2),
        (1, 1),
        (2, 0),
        (2, 1),
        (2, 2),
    ]


def test_open_log_selects_parquet_or_kafka_from_uri(spark):
    assert isinstance(open_log(spark, "hdfs://host/feed/log"), ParquetLog)
    kafka_log = open_log(spark, "kafka://a:9092,b:9092/trains?partitions=3")
    assert kafka_log == KafkaLog(spark, "a:9092,b:9092", "trains", 3)


def test_kafka_read_returns_log_schema_and_utc_timestamps(
    spark, echoing_connector, like_a_cluster
):
    records_df = KafkaLog(spark, "a:9092", "trains", connector=echoing_connector).read()
    assert records_df.schema.simpleString() == LOG_SCHEMA.simpleString()
    record = records_df.first()
    assert record.message_timestamp == datetime(2024, 3, 31, 3, 30)
    assert json.loads(record.msg_value) == {
        "kafka.bootstrap.servers": "a:9092",
        "subscribe": "trains",
        "startingoffsets": "earliest",
        "includeheaders": "true",
        "minpartitions": str(spark.sparkContext.defaultParallelism),
    }


def test_kafka_seeks_to_stored_offsets(spark, echoing_connector):
    log = KafkaLog(spark, "a:9092", "trains", partitions=2, connector=echoing_connector)
    options = json.loads(log.read(OffsetRange(start={1: 7})).first().msg_value)
    assert json.loads(options["startingoffsets"]) == {"trains": {"0": -2, "1": 7}}


def test_kafka_stream_round_trip_preserves_message_timestamps(
    spark, folder_connector, tmp_path
):
    log = KafkaLog(spark, "a:9092", "trains", connector=folder_connector)
    target = tmp_path / "out"
    log.publish(messages(spark, "ä", "b"), WriteId())
    writer = log.read_stream(batch_limit=10).writeStream
    query = writer.start(
        str(target), "parquet", checkpointLocation=str(tmp_path / "checkpoint")
    )
    query.processAllAvailable()
    query.stop()
    records = collect_sorted(
        spark.read.parquet(str(target)), "message_timestamp", "msg_key", "msg_value"
    )
    assert records == [
        (timestamp_at(0), None, "ä".encode()),
        (timestamp_at(1), None, b"b"),
    ]
