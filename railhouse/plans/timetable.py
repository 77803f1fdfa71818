"""Build a timetable for journey planners from the daily runs.

A *call* is a passenger stop with an arrival and a departure time. A *trip* groups all runs of one
train number that make the same calls at the same times of day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from railhouse.analytics.routes import ROUTE_ORDER, route_rows
from railhouse.analytics.stations import STATION
from railhouse.operators.ordered import OrderedGroups
from railhouse.operators.skew import lookup_join, measured
from railhouse.schemas import ARRIVAL, DEPARTURE, RUN_KEY
from railhouse.scratch import checkpoint
from railhouse.sources.files import Location

TRIP_KEY = ("train_number", "first_date")
CALL_COLUMNS = ("stop_sequence", STATION, "arrival_seconds", "departure_seconds")


def _seconds_since_midnight(timestamp: Column) -> Column:
    since_midnight = timestamp - F.col("departure_date").cast("timestamp_ntz")
    return F.floor(since_midnight.cast("decimal(24,6)")).cast("bigint")


def build_planned_calls(standard_df: DataFrame) -> DataFrame:
    """Return each run's scheduled calls, including cancelled ones.

    Times are in seconds since the start of the departure date. An arrival directly followed by a
    departure from the same station is merged into one call. Any other row becomes a call with
    equal arrival and departure times.
    """
    stops_df = (
        route_rows(standard_df)
        .where("commercial_stop")
        .select(*RUN_KEY, *ROUTE_ORDER, STATION)
    )
    current_row = F.struct(STATION, "row_type", "scheduled_time")

    def is_same_call(first: Column, second: Column) -> Column:
        is_arrival_then_departure = (first["row_type"] == ARRIVAL) & (
            second["row_type"] == DEPARTURE
        )
        return (
            is_arrival_then_departure & (first[STATION] == second[STATION])
        ).eqNullSafe(True)

    ordered_calls = (
        OrderedGroups.of(stops_df, RUN_KEY, ROUTE_ORDER)
        .with_previous("previous", current_row)
        .with_next("next", current_row)
        .where(~is_same_call(F.col("previous"), current_row))
        .with_row_number("stop_sequence")
    )
    arrival_time = F.col("scheduled_time")
    departure_time = F.when(
        is_same_call(current_row, F.col("next")), F.col("next.scheduled_time")
    )
    return ordered_calls.rows.select(
        *RUN_KEY,
        F.col("stop_sequence").cast("int"),
        STATION,
        _seconds_since_midnight(arrival_time).alias("arrival_seconds"),
        _seconds_since_midnight(departure_time.otherwise(arrival_time)).alias(
            "departure_seconds"
        ),
    )


def _build_calendar(calls_df: DataFrame) -> DataFrame:
    """Return each run that has at least two calls, with the ``first_date`` of its trip.

    Runs are compared by a 128-bit XOR of their call hashes, which avoids collecting their calls.
    """
    hashes = (F.bit_xor(F.xxhash64(F.lit(seed), *CALL_COLUMNS)) for seed in range(2))
    runs_df = calls_df.groupBy(*RUN_KEY).agg(
        F.count("*").alias("calls"), F.array(*hashes).alias("pattern")
    )
    runs_df = runs_df.where(F.col("calls") >= 2)
    join_keys = ["train_number", "calls", "pattern"]
    trips_df = runs_df.groupBy(*join_keys).agg(
        F.min("departure_date").alias("first_date")
    )
    return lookup_join(runs_df, trips_df, join_keys).drop("pattern")


def write_timetable(standard_df: DataFrame, path: str) -> None:
    """Write ``trips``, ``stop_times`` and ``calendar`` to a new folder atomically.

    A trip is keyed by its train number and the first date on which it runs.
    """
    with Location(standard_df.sparkSession, path).staged() as staging_dir:
        calls_df = checkpoint(build_planned_calls(standard_df))
        runs_df = checkpoint(_build_calendar(calls_df))
        trips_df = runs_df.where(F.col("departure_date") == F.col("first_date")).select(
            *TRIP_KEY, "calls"
        )
        candidate_calls_df = calls_df.withColumnRenamed("departure_date", "first_date")
        tables = {
            "trips": trips_df,
            "stop_times": candidate_calls_df.join(
                measured(trips_df), list(TRIP_KEY), "left_semi"
            ),
            "calendar": runs_df.select(
                *TRIP_KEY, F.col("departure_date").alias("service_date")
            ),
        }
        for name, df in tables.items():
            df.write.parquet((staging_dir / name).path)


def read_timetable(spark: SparkSession, path: str) -> DataFrame:
    """Read each trip's calls with its comma-separated ``service_dates``."""
    service_dates = F.sort_array(F.collect_list("service_date")).cast("array<string>")
    calendar_by_trip = spark.read.parquet(f"{path}/calendar").groupBy(*TRIP_KEY)
    trip_dates_df = calendar_by_trip.agg(
        F.array_join(service_dates, ",").alias("service_dates")
    )
    return lookup_join(
        spark.read.parquet(f"{path}/stop_times"), trip_dates_df, TRIP_KEY
    )
