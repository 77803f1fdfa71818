"""Hourly metrics that stay exact under late and duplicate stop reports.

Both are chained aggregations, which Spark cannot stream without a watermark. The outer aggregation
is therefore computed per micro-batch, against a stored table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from railhouse.analytics.routes import ON_TIME_MINUTES, observed_delay
from railhouse.functions.keys import key_text
from railhouse.functions.logic import all_not_null
from railhouse.functions.times import to_utc_date, floor_to_interval
from railhouse.layout import nullable_struct
from railhouse.operators.merge import upsert
from railhouse.operators.messages import stop_rows
from railhouse.operators.skew import broadcast_if_small, lookup_join, estimate_max_bytes
from railhouse.operators.standardize import build_time_conversions
from railhouse.quality.report import (
    COUNT_COLUMNS,
    CRITICAL_FIELDS,
    DUPLICATES,
    TOTAL,
    row_error_conditions,
)
from railhouse.schemas import DOUBLE, LOG_ORDER, LONG, NATURAL_KEY, TEXT, TIME
from railhouse.scratch import cached, checkpoint
from railhouse.sources.keyed import KeyedTable, collect_distinct_days
from railhouse.sources.tables import DAY, WriteId
from railhouse.streaming.stream import Stream

HOUR = "window_start"
STATION_HOUR_KEY = ["station_short_code", HOUR]

HOURLY_QUALITY_SCHEMA = nullable_struct(
    window_start=TIME, **dict.fromkeys(COUNT_COLUMNS, LONG)
)
STATION_DELAYS_SCHEMA = nullable_struct(
    station_short_code=TEXT,
    window_start=TIME,
    stops=LONG,
    measured=LONG,
    late_stops=LONG,
    mean_delay=DOUBLE,
    max_delay=LONG,
)


def hourly_quality_table(spark: SparkSession, path: str) -> KeyedTable:
    return KeyedTable(spark, path, HOURLY_QUALITY_SCHEMA, [HOUR])


def station_delays_table(spark: SparkSession, path: str) -> KeyedTable:
    return KeyedTable(
        spark, path, STATION_DELAYS_SCHEMA, STATION_HOUR_KEY, to_utc_date(HOUR)
    )


def _quality_updates(messages: DataFrame) -> DataFrame:
    """Stream each hour's counts when they increase, and each key when it is first duplicated.

    A single aggregation tracks both the hourly totals and the keys within each hour. Only
    key-level rows have ``duplicate_records`` set to 1.
    """
    error_conditions = row_error_conditions()
    key_columns = [HOUR, *NATURAL_KEY]
    stops = stop_rows(messages, CRITICAL_FIELDS)
    is_hourly_total = F.col(DUPLICATES) == 0
    return (
        stops.withColumns(
            {HOUR: floor_to_interval("message_timestamp", 60), **error_conditions}
        )
        .groupingSets([[HOUR], key_columns], *key_columns)
        .agg(
            F.count("*").alias(TOTAL),
            (F.grouping_id() == 0).cast("bigint").alias(DUPLICATES),
            *(F.count_if(name).alias(name) for name in error_conditions),
        )
        .where(is_hourly_total | (F.col(TOTAL) > 1))
        .withColumn("revision", F.when(is_hourly_total, F.col(TOTAL)))
        .dropDuplicates([*key_columns, "revision"])
        .select(*HOURLY_QUALITY_SCHEMA.names)
    )


def start_hourly_quality(stream: Stream, table_path: str) -> StreamingQuery:
    """Maintain a quality report per clock hour of the message timestamp."""
    reports_table = hourly_quality_table(stream.spark, table_path)
    count_aggs = [
        (F.sum if name == DUPLICATES else F.max)(name).alias(name)
        for name in COUNT_COLUMNS
    ]

    def process_batch(updates: DataFrame, write_id: WriteId) -> None:
        combined = reports_table.read_or_empty().unionByName(updates)
        reports_table.replace(combined.groupBy(HOUR).agg(*count_aggs), write_id)

    return stream.update(
        reports_table, _quality_updates(stream.messages()), process_batch
    )


def _latest_delays(messages: DataFrame) -> DataFrame:
    """Stream the latest ``delay`` of each reported stop, using a stateful aggregation.

    Malformed reports with the same stop id can refer to different stations or hours. A stop is
    therefore emitted once for every station-hour it has been reported under, and ``counts`` is
    true only for the station-hour of its latest report.
    """
    stops = stop_rows(messages, [*NATURAL_KEY, "actual_time", "difference_in_minutes"])
    station_hour = F.struct(
        "station_short_code", floor_to_interval("scheduled_time", 60).alias(HOUR)
    )
    valid_station_hour = F.when(
        all_not_null("station_short_code", "scheduled_time"), station_hour
    )
    report = F.struct(
        *LOG_ORDER, valid_station_hour.alias("named"), observed_delay().alias("delay")
    )
    is_current = F.col("named").eqNullSafe(F.col("latest.named")).alias("counts")
    return (
        stops.withColumns({"stop": key_text(), **build_time_conversions(stops)})
        .groupBy("stop")
        .agg(
            F.max(report).alias("latest"),
            F.collect_set(valid_station_hour).alias("ever_named"),
        )
        .withColumn("named", F.explode("ever_named"))
        .select("named.*", "stop", "latest.delay", is_current)
    )


def _aggregate_delay_metrics(stops: DataFrame) -> DataFrame:
    delay = F.when(F.col("counts"), F.col("delay"))
    return stops.groupBy(*STATION_HOUR_KEY).agg(
        F.count_if("counts").alias("stops"),
        F.count(delay).alias("measured"),
        F.count_if(delay > ON_TIME_MINUTES).alias("late_stops"),
        F.avg(delay).alias("mean_delay"),
        F.max(delay).alias("max_delay"),
    )


def start_station_delays(stream: Stream, table_path: str) -> StreamingQuery:
    """Maintain delay metrics per station and scheduled hour, using each stop's latest report.

    A newer report can lower a maximum, so any hour in which a stop's delay changed is
    re-aggregated from a state table of stops. Reports that change no delay trigger no write.
    """
    delays = _latest_delays(stream.messages())
    metrics_table = station_delays_table(stream.spark, table_path)
    key_columns = [*STATION_HOUR_KEY, "stop"]
    state_path = stream.state_path("stops")
    state_table = KeyedTable(
        stream.spark, state_path, delays.schema, key_columns, to_utc_date(HOUR)
    )

    def process_batch(updates: DataFrame, write_id: WriteId) -> None:
        with cached(updates):
            days = collect_distinct_days(updates.select(to_utc_date(HOUR).alias(DAY)))
            stored = state_table.read_stored(days).drop(DAY)
            changes = checkpoint(
                lookup_join(updates, stored, updates.columns, "left_anti")
            )
        if size_bytes := estimate_max_bytes(changes):
            affected_stops = stored.join(
                broadcast_if_small(changes, size_bytes), STATION_HOUR_KEY, "left_semi"
            )
            metrics = _aggregate_delay_metrics(
                upsert(affected_stops, changes, key_columns)
            )
            # Update the state table last so that a replayed batch detects the same changes.
            metrics_table.merge(metrics, write_id, keep_if=F.col("stops") > 0)
            state_table.merge(changes, write_id)

    return stream.update(state_table, delays, process_batch)
