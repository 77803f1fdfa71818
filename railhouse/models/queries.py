"""Named queries that train and apply models on the standard zone."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from railhouse.models import anomalies, causes, delays, profiles
from railhouse.sources.snapshot import Snapshot

# Models are trained on runs before this date and score the remaining runs.
CUTOFF_DATE = date(2024, 3, 25)


def predict_final_delay(
    spark: SparkSession, data_dir: str, cut_off: date = CUTOFF_DATE
) -> DataFrame:
    """Return each run's final delay as predicted at departure, alongside the actual delay."""
    return delays.forecast_final_delay(Snapshot(spark, data_dir).standard(), cut_off)


def predict_late_runs(
    spark: SparkSession, data_dir: str, cut_off: date = CUTOFF_DATE
) -> DataFrame:
    """Return each run's timetable-based probability of ending late, alongside the outcome."""
    return delays.forecast_lateness(Snapshot(spark, data_dir).standard(), cut_off)


def predict_missing_causes(
    spark: SparkSession, data_dir: str, cut_off: date = CUTOFF_DATE
) -> DataFrame:
    """Return each delay's predicted cause category, alongside the reported one if present."""
    return causes.suggest_causes(Snapshot(spark, data_dir).standard(), cut_off)


def cluster_station_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's daily traffic profile, assigned to one of five clusters."""
    return profiles.cluster_profiles(Snapshot(spark, data_dir).standard())


def detect_unusual_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return runs with anomalous running or dwell times, labelled as disruptions or entry errors."""
    return anomalies.find_anomalous_runs(Snapshot(spark, data_dir).standard())
