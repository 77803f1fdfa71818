"""Live views of trains, maintained as streaming aggregates.

Each keeps the first or last row in log order, so arrival order does not matter, and a stuck
train's messages are aggregated map-side. The same functions work on static DataFrames.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from railhouse.analytics.routes import ON_TIME_MINUTES
from railhouse.functions.keys import key_day, stop_id
from railhouse.functions.logic import all_not_null
from railhouse.functions.times import parse_date, parse_time
from railhouse.layout import nullable_struct
from railhouse.operators.messages import parse_messages, stop_rows
from railhouse.schemas import (
    ARRIVAL,
    DATE,
    FLAG,
    KEY_DAY,
    LOG_ORDER,
    LONG,
    MESSAGE_ORDER,
    NATURAL_KEY,
    RUN_KEY,
    STOP_ID,
    TEXT,
    TIME,
    TIMETABLE_COLUMN,
)
from railhouse.sources.keyed import KeyedTable
from railhouse.streaming.stream import Stream

POSITIONS_SCHEMA = nullable_struct(
    train_number=LONG,
    departure_date=TEXT,
    message_timestamp=TIME,
    running_currently=FLAG,
    last_station=TEXT,
    last_row_type=TEXT,
    last_actual_time=TIME,
    delay_minutes=LONG,
    next_station=TEXT,
)
ALERTS_SCHEMA = nullable_struct(
    train_number=LONG,
    departure_date=TEXT,
    alert_time=TIME,
    station_short_code=TEXT,
    first_delay=LONG,
    worst_delay=LONG,
)
TRACK_CHANGES_SCHEMA = nullable_struct(
    train_travel_id=TEXT,
    train_number=LONG,
    station_short_code=TEXT,
    first_track=TEXT,
    first_seen=TIME,
    current_track=TEXT,
    last_seen=TIME,
    key_day=DATE,
)


def _run_keyed_table(spark: SparkSession, path: str, schema: StructType) -> KeyedTable:
    return KeyedTable(spark, path, schema, RUN_KEY, parse_date(F.col("departure_date")))


def positions_table(spark: SparkSession, path: str) -> KeyedTable:
    return _run_keyed_table(spark, path, POSITIONS_SCHEMA)


def alerts_table(spark: SparkSession, path: str) -> KeyedTable:
    return _run_keyed_table(spark, path, ALERTS_SCHEMA)


def track_changes_table(spark: SparkSession, path: str) -> KeyedTable:
    return KeyedTable(
        spark, path, TRACK_CHANGES_SCHEMA, [STOP_ID], F.col(KEY_DAY), hidden=[KEY_DAY]
    )


def latest_positions(messages: DataFrame) -> DataFrame:
    """Return the last stop with an actual time and the next arrival from each run's latest message."""
    stop_fields = (
        "station_short_code",
        "row_type",
        "actual_time",
        "difference_in_minutes",
    )
    trains = parse_messages(
        messages, [*RUN_KEY, "running_currently", "cancelled", *stop_fields]
    )
    stops_passed = F.col("stops_passed")

    def ordinal_if_observed(stop: Column, index: Column) -> Column:
        return F.when(parse_time(stop["actual_time"]).isNotNull(), index + 1)

    def is_upcoming_arrival(stop: Column, index: Column) -> Column:
        is_cancelled = stop["cancelled"].eqNullSafe(True)
        return (index >= stops_passed) & (stop["row_type"] == ARRIVAL) & ~is_cancelled

    stops_passed_expr = F.zeroifnull(
        F.array_max(F.transform(TIMETABLE_COLUMN, ordinal_if_observed))
    )
    last_stop = F.get(TIMETABLE_COLUMN, stops_passed - 1)
    position = F.struct(
        "message_timestamp",
        "running_currently",
        last_stop["station_short_code"].alias("last_station"),
        last_stop["row_type"].alias("last_row_type"),
        parse_time(last_stop["actual_time"]).alias("last_actual_time"),
        last_stop["difference_in_minutes"].alias("delay_minutes"),
        F.get(F.filter(TIMETABLE_COLUMN, is_upcoming_arrival), 0)[
            "station_short_code"
        ].alias("next_station"),
    )
    return (
        trains.where(all_not_null(*RUN_KEY))
        .withColumn("stops_passed", stops_passed_expr)
        .select(
            *RUN_KEY,
            position.alias("position"),
            F.struct(*MESSAGE_ORDER).alias("place"),
        )
        .groupBy(*RUN_KEY)
        .agg(F.max_by("position", "place").alias("position"))
        .select(*RUN_KEY, "position.*")
    )


def delay_alerts(messages: DataFrame) -> DataFrame:
    """Return the first late observation and the maximum delay for each run observed late."""
    delay = F.col("difference_in_minutes")
    fields = [*RUN_KEY, "station_short_code", "actual_time", "difference_in_minutes"]
    stops = stop_rows(messages, fields)
    has_actual_time = parse_time(F.col("actual_time")).isNotNull()
    observation = F.struct(
        F.col("message_timestamp").alias("alert_time"),
        "station_short_code",
        delay.alias("first_delay"),
    )
    return (
        stops.where(
            all_not_null(*RUN_KEY) & (delay > ON_TIME_MINUTES) & has_actual_time
        )
        .groupBy(*RUN_KEY)
        .agg(
            F.min_by(observation, F.struct(*LOG_ORDER)).alias("first"),
            F.max(delay).alias("worst_delay"),
        )
        .select(*RUN_KEY, "first.*", "worst_delay")
    )


def announced_tracks(messages: DataFrame) -> DataFrame:
    """Return each stop's first and latest announced platform track."""
    track = F.col("commercial_track")
    event_time = F.col("message_timestamp")
    log_order = F.struct(*LOG_ORDER)
    first_fields = F.struct(track.alias("first_track"), event_time.alias("first_seen"))
    last_fields = F.struct(
        "train_number",
        "station_short_code",
        track.alias("current_track"),
        event_time.alias("last_seen"),
    )
    return (
        stop_rows(messages, [*NATURAL_KEY, "commercial_track"])
        .where(all_not_null(*NATURAL_KEY) & (track != ""))
        .groupBy(stop_id().alias(STOP_ID), key_day().alias(KEY_DAY))
        .agg(
            F.min_by(first_fields, log_order).alias("first"),
            F.max_by(last_fields, log_order).alias("last"),
        )
        .select(STOP_ID, "first.*", "last.*", KEY_DAY)
    )


def start_positions(stream: Stream, table_path: str) -> StreamingQuery:
    """Maintain a table of every run's last reported position."""
    positions = latest_positions(stream.messages())
    return stream.upsert_into(positions, positions_table(stream.spark, table_path))


def start_alerts(stream: Stream, table_path: str) -> StreamingQuery:
    """Maintain a table with one alert per late run. Alerts are updated but never deleted."""
    alerts = delay_alerts(stream.messages())
    return stream.upsert_into(alerts, alerts_table(stream.spark, table_path))


def start_track_changes(stream: Stream, table_path: str) -> StreamingQuery:
    """Maintain a table of stops whose track changed, deleting any that revert to their first track."""
    tracks = announced_tracks(stream.messages())
    track_changed = F.col("first_track") != F.col("current_track")
    return stream.upsert_into(
        tracks, track_changes_table(stream.spark, table_path), track_changed
    )
