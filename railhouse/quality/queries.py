"""Named data quality queries for the log and the zones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from railhouse.functions.times import to_utc_date
from railhouse.operators.messages import stop_rows
from railhouse.quality import delivery, findings, formats, gauges, zone_checks
from railhouse.quality.report import CRITICAL_FIELDS, compute_quality_counts
from railhouse.schemas import LOG_POSITION, RUN_KEY
from railhouse.sources.snapshot import Snapshot


def unreadable_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the log messages from which no field can be parsed, with the reason."""
    return findings.find_dead_letters(Snapshot(spark, data_dir).messages())


def missing_value_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls in each field of the flattened log and flag the critical fields."""
    return findings.count_nulls_by_field(Snapshot(spark, data_dir).messages())


def duplicate_key_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the natural keys that occur more than once in the log."""
    return findings.find_duplicate_keys(Snapshot(spark, data_dir).messages())


def timestamp_format_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the log's unparseable timestamp strings per field, with the reason."""
    return findings.find_unparseable_times(Snapshot(spark, data_dir).messages())


def date_format_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the malformed departure dates in the log."""
    return findings.find_malformed_dates(Snapshot(spark, data_dir).messages())


def format_error_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count values that violate the expected pattern in each date and time field of the log."""
    fields = [path.partition(".")[0] for path in formats.FEED_PATTERNS]
    stops_df = stop_rows(Snapshot(spark, data_dir).messages(), fields)
    return formats.count_pattern_errors(stops_df, formats.FEED_PATTERNS)


def repair_entry_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair malformed codes, dates and times, and return only the repaired stop rows."""
    stops_df = stop_rows(Snapshot(spark, data_dir).messages(), CRITICAL_FIELDS)
    repaired_df = findings.repair_stops(stops_df).where("was_repaired")
    return repaired_df.select(
        *LOG_POSITION,
        "row_index",
        *RUN_KEY,
        "station_short_code",
        "row_type",
        "scheduled_time",
    )


def quality_by_day_and_operator(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the quality report per message day and operator to trace the source of bad data."""
    messages_df = Snapshot(spark, data_dir).messages()
    stops_df = stop_rows(messages_df, [*CRITICAL_FIELDS, "operator_short_code"])
    stops_with_day_df = stops_df.withColumn(
        "message_day", to_utc_date("message_timestamp")
    )
    return compute_quality_counts(
        stops_with_day_df, by=["message_day", "operator_short_code"]
    )


def stale_version_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return out-of-order messages that would supersede a newer version of the same run."""
    return delivery.find_stale_versions(Snapshot(spark, data_dir).messages())


def feed_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gaps of more than 15 minutes between messages."""
    return delivery.find_message_gaps(Snapshot(spark, data_dir).log())


def failed_fetch_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each streak of failed fetches with its length and recovery time."""
    return delivery.find_failure_streaks(Snapshot(spark, data_dir).responses())


def log_partition_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize volume, missing offsets and unexpected keyed messages per log partition."""
    return delivery.compute_partition_health(Snapshot(spark, data_dir).log())


def approx_distinct_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct trains, stations and stops in the log, per day and overall."""
    return gauges.estimate_distinct_counts(Snapshot(spark, data_dir).messages())


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which trains and stations account for at least 1% of the log's stop rows."""
    return gauges.find_heavy_hitters(Snapshot(spark, data_dir).messages())


def read_back_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily row counts and time ranges for each of the three zones."""
    return zone_checks.summarize_zones_by_day(
        Snapshot(spark, data_dir).zone_paths.open(spark)
    )


def quality_history_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each quality metric's daily rate, flagged when above twice the prior week's rate."""
    return zone_checks.compute_metric_trends(Snapshot(spark, data_dir).quality())


def standard_zone_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return incomplete or inconsistent standard zone records, one row per problem."""
    return zone_checks.audit_rows(Snapshot(spark, data_dir).standard())


def reconcile_landing_with_standard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return landed stops whose latest update was not merged into the standard zone."""
    snapshot = Snapshot(spark, data_dir)
    return zone_checks.find_unmerged_stops(snapshot.landing(), snapshot.standard())
