"""Point-in-time analyses of the live feed, using history that only the message log retains."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from railhouse.functions.keys import key_text
from railhouse.functions.logic import absent, all_not_null, safe_divide
from railhouse.functions.times import exact_seconds, minutes, time_literal
from railhouse.operators.messages import stop_rows
from railhouse.operators.skew import lookup_join
from railhouse.operators.standardize import build_time_conversions, standard_rows
from railhouse.schemas import DEPARTURE, LOG_ORDER, NATURAL_KEY, STOP_ID
from railhouse.scratch import checkpoint

HORIZON_MINUTES = (0, 5, 15, 60)


def compute_estimate_errors(messages: DataFrame) -> DataFrame:
    """Compute live estimate errors against the latest actual time, by source and horizon."""
    fields = [*NATURAL_KEY, "live_estimate_time", "estimate_source", "actual_time"]
    stops = stop_rows(messages, fields).where(all_not_null(*NATURAL_KEY))
    estimate_cols = ("message_timestamp", "live_estimate_time", "estimate_source")
    is_estimate = absent("actual_time")
    observation = F.when(~is_estimate, F.struct(*LOG_ORDER, "actual_time"))
    # Map-side aggregation collapses a stop's observations and duplicate estimates before shuffling.
    reports = checkpoint(
        stops.withColumns({"stop": key_text(), **build_time_conversions(stops)})
        .where(~is_estimate | all_not_null("live_estimate_time"))
        .groupBy(
            "stop",
            *(F.when(is_estimate, F.col(name)).alias(name) for name in estimate_cols),
        )
        .agg(
            F.count("*").alias("copies"),
            F.max(observation)["actual_time"].alias("actual_time"),
        )
    )
    actual_col = "actual_time"
    actuals = reports.where(~is_estimate).select("stop", actual_col)
    lead_time = F.col(actual_col) - F.col("message_timestamp")
    horizon = F.greatest(
        *(F.when(lead_time >= minutes(bound), bound) for bound in HORIZON_MINUTES)
    )
    error = exact_seconds(actual_col, "live_estimate_time")
    weight = F.col("copies")

    def weighted_mean(value: Column) -> Column:
        return safe_divide(F.sum(value * weight.cast("decimal(12,0)")), F.sum(weight))

    return (
        lookup_join(reports.where(is_estimate).drop(actual_col), actuals, ["stop"])
        .where(lead_time > minutes(0))
        .groupBy("estimate_source", horizon.alias("horizon_minutes"))
        .agg(
            F.sum(weight).alias("estimates"),
            weighted_mean(error).alias("mean_error_seconds"),
            weighted_mean(F.abs(error)).alias("mean_absolute_error_seconds"),
            weighted_mean((F.abs(error) <= 60).cast("int")).alias(
                "within_minute_share"
            ),
        )
    )


def build_departure_boards(
    messages: DataFrame, as_of: datetime, limit: int = 5
) -> DataFrame:
    """Return each station's next departures as known at ``as_of``, including cancelled ones."""
    cutoff = time_literal(as_of)
    display_cols = ("commercial_track", "cancelled")
    fields = [
        *NATURAL_KEY,
        *display_cols,
        "commercial_stop",
        "live_estimate_time",
        "actual_time",
    ]
    stops = standard_rows(
        stop_rows(messages.where(F.col("message_timestamp") <= cutoff), fields)
    )
    pending_departures = stops.withColumn(
        "expected_time", F.coalesce("live_estimate_time", "scheduled_time")
    ).where(
        (F.col("row_type") == DEPARTURE)
        & F.col("commercial_stop")
        & all_not_null("station_short_code", "scheduled_time")
        & F.col("actual_time").isNull()
        & (F.col("expected_time") >= cutoff)
    )
    # The limit is applied map-side, so even a hub station shuffles at most `limit` rows per task.
    station_window = Window.partitionBy("station_short_code").orderBy(
        "expected_time", STOP_ID
    )
    boards = pending_departures.select(
        "station_short_code",
        F.row_number().over(station_window).alias("board_position"),
        STOP_ID,
        "train_number",
        "scheduled_time",
        "expected_time",
        *display_cols,
    )
    return boards.where(F.col("board_position") <= limit)
