"""Checks on the stored zones: content audits, metric trends and cross-zone reconciliation."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from railhouse.functions.keys import stop_id
from railhouse.functions.logic import labels_where, all_not_null, safe_divide
from railhouse.functions.times import to_utc_date, exact_seconds
from railhouse.operators.messages import stop_rows
from railhouse.operators.skew import lookup_join, spread
from railhouse.schemas import ARRIVAL, DEPARTURE, NATURAL_KEY, STOP_ID
from railhouse.sources.zones import Zones

# The feed reports delays in whole minutes, so they may differ from its timestamps by this much.
DELAY_TOLERANCE_SECONDS = 60


def summarize_zones_by_day(zones: Zones) -> DataFrame:
    """Return the row count and time range per zone and day. Raises if a zone is missing."""
    zone_dfs = [
        zone.read().select(
            F.lit(name).alias("zone_name"), F.col(time_col).alias("time")
        )
        for name, zone, time_col in (
            ("landing", zones.landing, "message_timestamp"),
            ("standard", zones.standard, "message_timestamp"),
            ("quality", zones.quality, "data_quality_generation_time"),
        )
    ]
    return (
        reduce(DataFrame.unionByName, zone_dfs)
        .groupBy("zone_name", to_utc_date("time").alias("zone_day"))
        .agg(
            F.count("*").alias("row_count"),
            F.min("time").alias("first_time"),
            F.max("time").alias("last_time"),
        )
    )


def compute_metric_trends(
    reports_df: DataFrame, baseline_days: int = 7, alert_factor: float = 2
) -> DataFrame:
    """Compare each metric's daily rate per record with its pooled rate over the preceding days."""

    def prefix_map_keys(column: str) -> Column:
        return F.transform_keys(
            column, lambda key, _: F.concat(F.lit(f"{column}."), key)
        )

    metrics = F.map_concat(
        prefix_map_keys("missing_values"),
        prefix_map_keys("anomalies"),
        F.create_map(F.lit("duplicate_records"), "duplicate_records"),
    )
    daily_df = (
        reports_df.select("*", F.explode(metrics).alias("metric", "found"))
        .where(all_not_null("found"))
        .groupBy(
            to_utc_date("data_quality_generation_time").alias("report_day"), "metric"
        )
        .agg(
            F.count("*").alias("reports"),
            F.sum("found").alias("found"),
            F.sum("total_train_travel_records").alias("records"),
        )
    )
    metric_window = Window.partitionBy("metric").orderBy(F.unix_date("report_day"))
    baseline_window = metric_window.rangeBetween(-baseline_days, -1)
    rates_df = daily_df.select(
        "report_day",
        "metric",
        "reports",
        safe_divide(F.col("found"), F.col("records")).alias("rate"),
        safe_divide(
            F.sum("found").over(baseline_window), F.sum("records").over(baseline_window)
        ).alias("baseline_rate"),
    )
    exceeds_threshold = F.col("rate") > F.col("baseline_rate") * alert_factor
    return rates_df.withColumn("is_alert", exceeds_threshold.eqNullSafe(True))


def audit_rows(standard_df: DataFrame) -> DataFrame:
    """Find records that are incomplete, internally inconsistent or in conflict with others.

    Returns one row per record and problem.
    """
    station_col = "station_short_code"
    uic_col = "station_uic_code"
    most_frequent_codes_df = (
        standard_df.where(all_not_null(station_col, uic_col))
        .groupBy(station_col, uic_col)
        .count()
        .groupBy(station_col)
        .agg(F.min_by(uic_col, F.struct(-F.col("count"), uic_col)).alias("usual_code"))
    )
    reported_seconds = F.col("difference_in_minutes").cast("decimal(19,0)") * 60
    delay_discrepancy = F.abs(
        exact_seconds("scheduled_time", "actual_time") - reported_seconds
    )
    problems = labels_where(
        {
            "incomplete_key": ~all_not_null(*NATURAL_KEY),
            "unknown_type": ~F.col("row_type").isin(ARRIVAL, DEPARTURE),
            "delay_mismatch": delay_discrepancy > DELAY_TOLERANCE_SECONDS,
            "actual_in_future": F.col("actual_time") > F.col("message_timestamp"),
            "station_code_conflict": F.col(uic_col) != F.col("usual_code"),
        }
    )
    return (
        lookup_join(standard_df, most_frequent_codes_df, [station_col], "left")
        .select(
            STOP_ID,
            F.explode(F.array(*problems)).alias("problem"),
            "train_number",
            station_col,
        )
        .where(all_not_null("problem"))
    )


def find_unmerged_stops(landing_df: DataFrame, standard_df: DataFrame) -> DataFrame:
    """Return landed stops that are ``missing`` or ``stale`` in the standard zone."""
    landed_at = F.col("message_timestamp")
    stored_at = F.col("stored_timestamp")
    landed_df = stop_rows(spread(landing_df), NATURAL_KEY).select(
        stop_id().alias(STOP_ID), landed_at
    )
    stored_df = standard_df.select(
        STOP_ID, F.col("message_timestamp").alias("stored_timestamp")
    )
    unmerged_df = (
        lookup_join(landed_df.distinct(), stored_df, [STOP_ID], "left")
        .where(stored_at.isNull() | (landed_at > stored_at))
        .groupBy(STOP_ID, stored_at)
        .agg(
            F.max(landed_at).alias("landed_timestamp"),
            F.count("*").alias("unmerged_reports"),
        )
    )
    finding = F.when(stored_at.isNull(), "missing").otherwise("stale").alias("finding")
    return unmerged_df.select(
        STOP_ID, finding, "landed_timestamp", stored_at, "unmerged_reports"
    )
