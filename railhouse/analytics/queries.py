"""Named queries for train performance analytics."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from railhouse.analytics import connections, gaps, live, punctuality, routes, stations
from railhouse.schemas import RUN_KEY, STOP_ID
from railhouse.sources.snapshot import Snapshot

BOARD_AS_OF_TIME = datetime(2024, 4, 2, 5)


def train_run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Origin, destination, scheduled times and delays of each run."""
    return routes.summarize_runs(Snapshot(spark, data_dir).standard()).drop(
        "train_type"
    )


def train_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every station-to-station leg, with its scheduled and actual running time."""
    return routes.legs(Snapshot(spark, data_dir).standard()).select(
        STOP_ID,
        *RUN_KEY,
        *routes.SEGMENT,
        "scheduled_seconds",
        "actual_seconds",
        "delay_gained",
    )


def station_punctuality_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Punctuality and cancellations of passenger arrivals, per station and day."""
    return punctuality.aggregate_arrivals_by_station_and_day(
        Snapshot(spark, data_dir).standard()
    )


def operator_performance_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cancellations and punctuality at the destination, per week, operator and category."""
    return punctuality.aggregate_runs_by_operator_and_week(
        Snapshot(spark, data_dir).standard()
    )


def segment_running_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median and p90 running times between adjacent stations."""
    return punctuality.compute_running_times(Snapshot(spark, data_dir).standard())


def approx_delay_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile delays per station."""
    return punctuality.compute_delay_percentiles(Snapshot(spark, data_dir).standard())


def chronic_late_trains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train numbers that ended late on three or more consecutive runs."""
    return punctuality.find_late_streaks(Snapshot(spark, data_dir).standard())


def delay_cause_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each operator's reported causes, ranked by minutes of delay."""
    return punctuality.rank_delay_causes(Snapshot(spark, data_dir).standard())


def train_ready_lead_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lead times of train-ready notices, per operator and source."""
    return punctuality.compute_ready_lead_times(Snapshot(spark, data_dir).standard())


def station_dwell_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scheduled and actual dwell times per station."""
    return stations.compute_dwell_times(Snapshot(spark, data_dir).standard())


def station_peak_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Busiest 60-minute window per station and day."""
    return stations.find_peak_hours(Snapshot(spark, data_dir).standard())


def track_occupancy_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trains recorded as arriving on a platform track that was still occupied."""
    return stations.find_platform_conflicts(Snapshot(spark, data_dir).standard())


def missed_connections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of kept and missed connections to the first scheduled onward train, per station."""
    return connections.count_connection_outcomes(Snapshot(spark, data_dir).standard())


def live_estimate_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Error metrics for the feed's live estimates, by source and forecast horizon."""
    return live.compute_estimate_errors(Snapshot(spark, data_dir).messages())


def departure_boards_as_of(
    spark: SparkSession, data_dir: str, as_of: datetime = BOARD_AS_OF_TIME
) -> DataFrame:
    """Every station's next five departures, as of a given point in time."""
    return live.build_departure_boards(Snapshot(spark, data_dir).messages(), as_of)


def fill_missing_actual_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing actual times, interpolated from the previous and next observations on the route."""
    return gaps.interpolate_missing_times(Snapshot(spark, data_dir).standard())
