"""Routes, legs and dwells of train runs, used by most analyses.

Merges never delete, so a run can contain stale rows from withdrawn timetables. Its *route rows*
are the valid rows from its latest message.

To handle skew, no step sends an arbitrarily large run to a single task. The latest message is found
with an aggregate and a join that Spark can split, and adjacent rows are paired within route chunks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from railhouse.functions.logic import is_true, all_not_null
from railhouse.functions.search import bisect_right
from railhouse.functions.times import whole_seconds
from railhouse.operators.skew import lookup_join
from railhouse.schemas import ARRIVAL, DEPARTURE, RUN_KEY, STOP_ID

# A train is on time if it is at most this many minutes late.
ON_TIME_MINUTES = 5
# Ties on scheduled time resolve correctly because ARRIVAL sorts before DEPARTURE.
ROUTE_ORDER = ("scheduled_time", "row_type", STOP_ID)
SEGMENT = ("from_station", "to_station")
# Target chunk size: about one in this many rows is sampled, by id hash, as a chunk boundary.
STRETCH_ROWS = 20_000

# Columns that a route step includes for both the current row and the next row.
_STEP_FIELDS = (
    "station_short_code",
    "row_type",
    "train_stopping",
    "cancelled",
    "scheduled_time",
    "actual_time",
    "delay",
)


def observed_delay() -> Column:
    """Return the delay in minutes, or null if the row has no actual time."""
    return F.when(all_not_null("actual_time"), F.col("difference_in_minutes"))


def _filter_valid_rows(standard: DataFrame) -> DataFrame:
    return standard.withColumn("delay", observed_delay()).where(
        all_not_null(*RUN_KEY, "station_short_code", "scheduled_time")
        & F.col("row_type").isin(ARRIVAL, DEPARTURE)
    )


def _filter_to_latest_message(df: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Keep the rows from each run's latest message and attach any extra per-run aggregates."""
    runs = df.groupBy(*RUN_KEY).agg(
        F.max("message_timestamp").alias("message_timestamp"), *extra_aggs
    )
    return lookup_join(df, runs, [*RUN_KEY, "message_timestamp"])


def route_rows(standard: DataFrame) -> DataFrame:
    """Return the valid rows from each run's latest message, with a ``delay`` column."""
    return _filter_to_latest_message(_filter_valid_rows(standard))


def split_routes_into_chunks(standard: DataFrame) -> DataFrame:
    """Return route rows with their chunk index in ``stretch``. Nearly all routes have one chunk.

    Each boundary row is duplicated at the end of the previous chunk and flagged ``is_overlap``.
    """
    sort_key = F.struct("message_timestamp", *ROUTE_ORDER)
    boundaries = F.col("cuts")
    is_boundary = F.pmod(F.xxhash64(STOP_ID), F.lit(STRETCH_ROWS)) == 0
    boundaries_agg = F.sort_array(F.collect_list(F.when(is_boundary, sort_key))).alias(
        "cuts"
    )
    is_overlap = F.explode(
        F.when(is_boundary, F.lit([False, True])).otherwise(F.lit([False]))
    )
    return (
        _filter_to_latest_message(_filter_valid_rows(standard), boundaries_agg)
        .withColumn("stretch", bisect_right(boundaries, sort_key))
        .drop("cuts")
        .withColumn("is_overlap", is_overlap)
        .withColumn("stretch", F.col("stretch") - F.col("is_overlap").cast("int"))
    )


def build_route_steps(standard: DataFrame) -> DataFrame:
    """Pair each route row with the next one (``next_`` columns), unless either is cancelled."""
    chunk_window = Window.partitionBy(*RUN_KEY, "stretch").orderBy(*ROUTE_ORDER)
    next_cols = (
        F.lead(name).over(chunk_window).alias(f"next_{name}") for name in _STEP_FIELDS
    )
    steps = (
        split_routes_into_chunks(standard)
        .select(
            STOP_ID,
            *RUN_KEY,
            "commercial_track",
            *_STEP_FIELDS,
            *next_cols,
            "is_overlap",
        )
        .where(~F.col("is_overlap"))
        .drop("is_overlap")
    )
    return steps.where(~is_true("cancelled") & ~is_true("next_cancelled")).withColumns(
        {
            "from_station": F.col("station_short_code"),
            "to_station": F.col("next_station_short_code"),
            "scheduled_seconds": whole_seconds("scheduled_time", "next_scheduled_time"),
            "actual_seconds": whole_seconds("actual_time", "next_actual_time"),
            "delay_gained": F.col("next_delay") - F.col("delay"),
        }
    )


def is_leg() -> Column:
    """Match steps where a departure is followed by an arrival at a different station."""
    departs_then_arrives = (F.col("row_type") == DEPARTURE) & (
        F.col("next_row_type") == ARRIVAL
    )
    return departs_then_arrives & (F.col("from_station") != F.col("to_station"))


def is_dwell() -> Column:
    """Match steps that are observed stops: an arrival, then a departure from the same station."""
    return (
        (F.col("row_type") == ARRIVAL)
        & (F.col("next_row_type") == DEPARTURE)
        & (F.col("from_station") == F.col("to_station"))
        & F.col("train_stopping")
        & F.col("next_train_stopping")
        & (F.col("next_actual_time") >= F.col("actual_time"))
    )


def legs(standard: DataFrame) -> DataFrame:
    return build_route_steps(standard).where(is_leg())


def dwells(standard: DataFrame) -> DataFrame:
    return build_route_steps(standard).where(is_dwell())


def summarize_runs(standard: DataFrame) -> DataFrame:
    """Return one row per run with its origin, destination, scheduled times and delays."""
    first_row_cols = {
        "operator_short_code": "operator_short_code",
        "train_type": "train_type",
        "train_category": "train_category",
        "train_cancelled": "train_cancelled",
        "origin_station": "station_short_code",
        "scheduled_start": "scheduled_time",
        "start_delay": "delay",
    }
    last_row_cols = {
        "destination_station": "station_short_code",
        "scheduled_end": "scheduled_time",
        "final_delay": "delay",
    }

    def build_struct(columns: dict[str, str]) -> Column:
        return F.struct(
            *(F.col(source).alias(name) for name, source in columns.items())
        )

    sort_key = F.struct(*ROUTE_ORDER)
    runs = (
        route_rows(standard)
        .groupBy(*RUN_KEY)
        .agg(
            F.min_by(build_struct(first_row_cols), sort_key).alias("first"),
            F.max_by(build_struct(last_row_cols), sort_key).alias("last"),
            F.count("*").alias("route_rows"),
            F.count_if("cancelled").alias("cancelled_rows"),
            F.max("delay").alias("max_delay"),
        )
    )
    return runs.select(
        *RUN_KEY, "first.*", "last.*", "route_rows", "cancelled_rows", "max_delay"
    )
