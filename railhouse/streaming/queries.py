"""Named queries that replay a snapshot through a streaming job and return its stored output.

Each job is stopped partway through and restarted from its checkpoint.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from railhouse.functions.times import to_micros
from railhouse.operators.ordered import OrderedGroups
from railhouse.operators.responses import describe_published, with_train_fields
from railhouse.schemas import (
    LOG_SCHEMA,
    LOG_POSITION,
    PUBLISHED_LOG_SCHEMA,
    STOP_ROWS_SCHEMA,
)
from railhouse.scratch import create_scratch_folder
from railhouse.sources.snapshot import Snapshot
from railhouse.sources.tables import AppendTable
from railhouse.sources.zones import landing_table
from railhouse.streaming import hourly, ingest, lateness, sessions, trains
from railhouse.streaming.replay import replay
from railhouse.streaming.stream import Stream

# Starts a stream that writes to the given location.
Job = Callable[[Stream, str], StreamingQuery]


def _replay_into_scratch(df: DataFrame, order_column: str, job: Job) -> str:
    output_path = create_scratch_folder(df.sparkSession).path
    replay(df, order_column, lambda stream: job(stream, output_path))
    return output_path


def _replay_log(spark: SparkSession, data_dir: str, job: Job) -> str:
    return _replay_into_scratch(Snapshot(spark, data_dir).log(), "msg_offset", job)


def stream_publish_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the responses as they arrive, and return metadata for each message on the log."""
    responses = Snapshot(spark, data_dir).responses()
    log_path = _replay_into_scratch(responses, "fetch_id", ingest.start_publishing)
    return describe_published(
        AppendTable(spark, log_path, PUBLISHED_LOG_SCHEMA).read_or_empty()
    )


def stream_land_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the log into an empty landing zone, and return the zone's contents."""
    path = _replay_log(spark, data_dir, ingest.start_landing)
    return landing_table(spark, path).read_or_empty()


def stream_flatten_stop_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the log as a stream, and return the table of stop rows."""
    path = _replay_log(spark, data_dir, ingest.start_flattening)
    return spark.read.schema(STOP_ROWS_SCHEMA).parquet(path)


def stream_zones_with_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update all three zones over three batches, and return the standard zone."""
    snapshot = Snapshot(spark, data_dir)
    paths = snapshot.working_zones("landing", "quality", "standard")
    replay(
        snapshot.log(),
        "msg_offset",
        lambda stream: ingest.start_zones_stream(stream, paths),
        deliveries_per_start=(2, 1),
    )
    return paths.open(spark).standard.read()


def stream_drop_resent_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate messages by value, and return metadata for each one emitted."""
    path = _replay_log(spark, data_dir, ingest.start_dropping_copies)
    train_fields = ("train_number", "train_version")
    return with_train_fields(
        spark.read.schema(LOG_SCHEMA).parquet(path), train_fields
    ).select(
        F.sha1("msg_value").alias("content_sha1"),
        F.length("msg_value").alias("byte_length"),
        *train_fields,
        *LOG_POSITION,
        "message_timestamp",
    )


def stream_dedupe_with_expiry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop duplicates that follow within an hour, and count how often each value was emitted."""
    log = Snapshot(spark, data_dir).log()
    event_time = F.col("message_timestamp")
    partitions = OrderedGroups.of(log, ["msg_partition"], ["msg_offset"])
    records = partitions.with_max_before("arrival", event_time).rows
    with_arrival_time = records.withColumn(
        "arrival", to_micros(F.greatest("arrival", event_time))
    )
    path = _replay_into_scratch(
        with_arrival_time, "arrival", ingest.start_dropping_recent_copies
    )
    content_key = F.sha1("msg_value").alias("content_sha1"), F.length(
        "msg_value"
    ).alias("byte_length")
    emitted = AppendTable(spark, path, LOG_SCHEMA).read_or_empty()
    return emitted.groupBy(*content_key).agg(F.count("*").alias("times_passed"))


def stream_late_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the messages that were more than an hour behind their partition's high watermark."""
    path = _replay_log(spark, data_dir, lateness.start_late_messages)
    return lateness.late_messages_table(spark, path).read_or_empty()


def stream_quality_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quality report for each clock hour of the log."""
    path = _replay_log(spark, data_dir, hourly.start_hourly_quality)
    return hourly.hourly_quality_table(spark, path).read_or_empty()


def stream_station_delay_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return delay metrics per station and scheduled hour, counting each stop once."""
    path = _replay_log(spark, data_dir, hourly.start_station_delays)
    return hourly.station_delays_table(spark, path).read_or_empty()


def stream_live_train_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's last reported position, delay and next station."""
    path = _replay_log(spark, data_dir, trains.start_positions)
    return trains.positions_table(spark, path).read_or_empty()


def stream_delay_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one alert for each run that was observed more than five minutes late."""
    path = _replay_log(spark, data_dir, trains.start_alerts)
    return trains.alerts_table(spark, path).read_or_empty()


def stream_track_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stops whose platform track differs from the one first announced."""
    path = _replay_log(spark, data_dir, trains.start_track_changes)
    return trains.track_changes_table(spark, path).read_or_empty()


def stream_train_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each train's reporting sessions, split at gaps of more than 30 minutes."""
    path = _replay_log(spark, data_dir, sessions.start_sessions)
    return sessions.sessions_table(spark, path).read_or_empty()
