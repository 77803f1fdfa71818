"""Station analytics: dwell times, peak hours and platform conflicts.

The data can be heavily skewed towards one hub, so no window is partitioned by station alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from railhouse.analytics.routes import dwells
from railhouse.functions.logic import is_true, all_not_null
from railhouse.functions.times import to_utc_date, minutes, floor_to_interval
from railhouse.operators.ordered import OrderedGroups
from railhouse.schemas import STOP_ID

STATION = "station_short_code"


def compute_dwell_times(standard: DataFrame, overrun_seconds: int = 60) -> DataFrame:
    """Compare scheduled and actual dwell times per station."""
    scheduled = F.col("scheduled_seconds")
    actual = F.col("actual_seconds")
    return (
        dwells(standard)
        .groupBy(STATION)
        .agg(
            F.count("*").alias("dwells"),
            F.avg(scheduled).alias("mean_scheduled_seconds"),
            F.avg(actual).alias("mean_actual_seconds"),
            F.max(actual).alias("max_actual_seconds"),
            F.count_if(actual > scheduled + overrun_seconds).alias("overruns"),
        )
    )


def find_peak_hours(standard: DataFrame) -> DataFrame:
    """Find the busiest 60-minute window that starts at a train movement, per station and day.

    Uses a sweep line partitioned by clock hour. The count starts at that hour's total; each
    movement is subtracted once passed, and next-hour movements are added at their time minus 60 min.
    """
    movement_counts = (
        standard.where(all_not_null(STATION, "scheduled_time") & ~is_true("cancelled"))
        .groupBy(STATION, "scheduled_time")
        .count()
    )

    def build_event(start: Column, leaving: Column, entering: Column) -> Column:
        return F.struct(
            start.alias("start"), leaving.alias("leaving"), entering.alias("entering")
        )

    time = F.col("scheduled_time")
    count = F.col("count")
    zero = F.lit(0)
    events = F.array(
        build_event(time, count, zero), build_event(time - minutes(60), zero, count)
    )
    hour_window = Window.partitionBy(STATION, "hour").orderBy("start", "entering")
    full_frame = hour_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    preceding_frame = hour_window.rowsBetween(Window.unboundedPreceding, -1)
    net_change = F.zeroifnull(
        F.sum(F.col("entering") - F.col("leaving")).over(preceding_frame)
    )
    window_counts = (
        movement_counts.select(STATION, F.inline(events))
        .withColumn("hour", floor_to_interval("start", 60))
        .withColumn("held", F.sum("leaving").over(full_frame) + net_change)
        .where(F.col("leaving") > 0)
    )
    return window_counts.groupBy(
        STATION, to_utc_date("start").alias("service_day")
    ).agg(
        F.sum("leaving").alias("movements"),
        F.max("held").alias("peak_movements"),
        F.min_by("start", F.struct(-F.col("held"), "start")).alias("peak_start"),
    )


def find_platform_conflicts(standard: DataFrame) -> DataFrame:
    """Find dwells that overlap an earlier dwell on the same platform track."""
    track_key = (STATION, "commercial_track")
    track_dwells = dwells(standard).where(F.col("commercial_track") != "")
    track_dwells = track_dwells.select(
        STOP_ID,
        "train_number",
        *track_key,
        F.col("actual_time").alias("actual_arrival"),
        F.col("next_actual_time").alias("actual_departure"),
    )
    by_arrival = OrderedGroups.of(track_dwells, track_key, ["actual_arrival", STOP_ID])
    occupancy = by_arrival.with_max_before(
        "occupied_until", F.col("actual_departure")
    ).rows
    return occupancy.where(F.col("actual_arrival") < F.col("occupied_until"))
