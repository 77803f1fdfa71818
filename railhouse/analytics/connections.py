"""Connection analysis: whether arriving passengers caught the first scheduled onward train."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railhouse.analytics.routes import route_rows
from railhouse.analytics.stations import STATION
from railhouse.functions.times import minutes
from railhouse.operators.ordered import OrderedGroups
from railhouse.schemas import ARRIVAL, STOP_ID

# Scheduled wait range for a planned connection, and the actual transfer time needed to make it.
SHORTEST_WAIT_MINUTES = 5
LONGEST_WAIT_MINUTES = 30
MIN_TRANSFER_MINUTES = 2

OUTCOMES = ("cancelled", "unknown", "kept", "missed")


def find_planned_connections(standard: DataFrame) -> DataFrame:
    """Return passenger arrivals that have a connection, with the departure in ``onward``.

    To avoid joining arrivals to departures, both are sorted into one timeline per station, with
    arrivals offset by the minimum wait. The connection is the next departure or, if that has the
    same train number as the arrival, the first subsequent departure of a different train.
    """
    is_arrival = F.col("row_type") == ARRIVAL
    ready_time = F.col("scheduled_time") + minutes(
        SHORTEST_WAIT_MINUTES
    ) * is_arrival.cast("int")
    stop = F.struct("train_number", "scheduled_time", "actual_time", "cancelled")
    stops = route_rows(standard).where("commercial_stop")
    stops = stops.select(
        STATION, ready_time.alias("moment"), "row_type", STOP_ID, stop.alias("call")
    )

    departure = F.when(~is_arrival, F.col("call"))
    next_train_differs = F.col("upcoming.train_number") != F.col("call.train_number")
    timeline = (
        OrderedGroups.of(stops, [STATION], ["moment", "row_type", STOP_ID])
        .with_next("upcoming", departure)
        .with_next(
            "after_change", F.when(~is_arrival & next_train_differs, F.col("upcoming"))
        )
    )
    onward = F.when(next_train_differs, F.col("upcoming")).otherwise(
        F.col("after_change")
    )
    scheduled_wait = F.col("onward.scheduled_time") - F.col("call.scheduled_time")
    return (
        timeline.rows.where(is_arrival)
        .withColumn("onward", onward)
        .where(scheduled_wait <= minutes(LONGEST_WAIT_MINUTES))
        .select(STATION, STOP_ID, "call.*", "onward")
    )


def count_connection_outcomes(standard: DataFrame) -> DataFrame:
    """Count connections per station by outcome: cancelled, unknown, kept or missed."""
    transfer_time = F.col("onward.actual_time") - F.col("actual_time")
    outcome = (
        F.when(F.col("cancelled") | F.col("onward.cancelled"), "cancelled")
        .when(transfer_time.isNull(), "unknown")
        .when(transfer_time >= minutes(MIN_TRANSFER_MINUTES), "kept")
        .otherwise("missed")
    )
    counts = (
        F.count_if(F.col("outcome") == o).alias(f"{o}_connections") for o in OUTCOMES
    )
    connections = find_planned_connections(standard).withColumn("outcome", outcome)
    return connections.groupBy(STATION).agg(F.count("*").alias("connections"), *counts)
