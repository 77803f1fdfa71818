"""Stop state history with validity intervals (SCD Type 2)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railhouse.functions.keys import key_text
from railhouse.functions.logic import all_not_null
from railhouse.operators.messages import stop_rows
from railhouse.operators.ordered import OrderedGroups
from railhouse.operators.standardize import build_time_conversions, latest_per_key
from railhouse.schemas import LOG_POSITION, NATURAL_KEY, STOP_ID

TRACKED_FIELDS = (
    "cancelled",
    "commercial_track",
    "difference_in_minutes",
    "live_estimate_time",
    "actual_time",
)


def build_state_history(messages: DataFrame) -> DataFrame:
    """Return one row per stop and state version. The current version has a null ``valid_to``.

    If updates share a timestamp, the last in log order is used. Stops with an incomplete natural
    key are excluded because their ids collide across different stops.
    """
    stops = stop_rows(messages, [*NATURAL_KEY, *TRACKED_FIELDS]).where(
        all_not_null(*NATURAL_KEY)
    )
    updates = latest_per_key(
        stops.withColumn("stop", key_text()),
        ["stop", "message_timestamp"],
        [*LOG_POSITION, "row_index"],
    )
    states = updates.withColumns(build_time_conversions(updates)).select(
        "stop",
        F.col("message_timestamp").alias("valid_from"),
        F.struct(*TRACKED_FIELDS).alias("state"),
    )
    versions = (
        OrderedGroups.of(states, ["stop"], ["valid_from"])
        .with_previous("state_before", F.col("state"))
        .where(~F.col("state").eqNullSafe(F.col("state_before")))
        .with_row_number("change_number")
        .with_next("valid_to", F.col("valid_from"))
    )
    change_number = F.col("change_number").cast("int")
    return versions.rows.select(
        F.sha1("stop").alias(STOP_ID),
        change_number,
        "state.*",
        "valid_from",
        "valid_to",
    )
