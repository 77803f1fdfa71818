"""Passenger reachability and travel times between stations.

A *ride* is a departure and any later arrival of the same run at another station, both open to
passengers. A run of n calls has about n * n / 2 rides, so they are never enumerated. The cost per
run scales with its calls times its distinct stations, and is distributed across tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railhouse.analytics.routes import SEGMENT, route_rows
from railhouse.analytics.stations import STATION
from railhouse.functions.logic import is_true, all_not_null
from railhouse.functions.times import minutes
from railhouse.operators.graph import shortest_paths
from railhouse.operators.ordered import OrderedGroups
from railhouse.operators.skew import (
    broadcast_if_small,
    lookup_join,
    measured,
    estimate_max_bytes,
)
from railhouse.schemas import ARRIVAL, DEPARTURE, RUN_KEY
from railhouse.scratch import checkpoint

_CALL_FIELDS = ("scheduled_time", "row_type", STATION)
# Days are stored as bigint bitmaps, in blocks of 2^6, so sets of days merge with a bitwise OR.
_DAY_BLOCK_BITS = 6


def get_passenger_calls(standard: DataFrame) -> DataFrame:
    """Return the route rows at which passengers can board or alight.

    Arrivals sort first on ties, so an arrival follows a departure only if it is strictly later.
    """
    calls = route_rows(standard).where(F.col("commercial_stop") & ~is_true("cancelled"))
    return calls.select(*RUN_KEY, *_CALL_FIELDS)


def find_busiest_station(standard: DataFrame) -> str | None:
    """Return the station with the most rows, breaking ties by ascending byte order."""
    counts = standard.where(all_not_null(STATION)).groupBy(STATION).count()
    top_row = counts.orderBy(F.desc("count"), STATION).first()
    return top_row[STATION] if top_row else None


def _aggregate_visits(calls: DataFrame) -> DataFrame:
    """Compute the first and last departure and arrival times per run and station."""
    times = {
        suffix: F.when(F.col("row_type") == row_type, F.col("scheduled_time"))
        for suffix, row_type in (("departs", DEPARTURE), ("arrives", ARRIVAL))
    }
    return calls.groupBy(*RUN_KEY, STATION).agg(
        *(F.min(time).alias(f"first_{suffix}") for suffix, time in times.items()),
        *(F.max(time).alias(f"last_{suffix}") for suffix, time in times.items()),
    )


def _find_served_pairs(visits: DataFrame) -> DataFrame:
    """Return the ``slowest`` and ``fastest`` ride for each run and station pair that it serves.

    ``fastest`` is null if the train leaves the first station again after reaching the second.
    """
    origins = visits.select(
        *RUN_KEY, F.col(STATION).alias(SEGMENT[0]), "first_departs", "last_departs"
    )
    destinations = visits.select(
        *RUN_KEY, F.col(STATION).alias(SEGMENT[1]), "first_arrives", "last_arrives"
    )
    slowest = F.col("last_arrives") - F.col("first_departs")
    gap = F.col("first_arrives") - F.col("last_departs")
    fastest = F.when(gap > minutes(0), gap)
    return (
        origins.join(destinations, list(RUN_KEY))
        .where((F.col("from_station") != F.col("to_station")) & (slowest > minutes(0)))
        .select(*RUN_KEY, *SEGMENT, slowest.alias("slowest"), fastest.alias("fastest"))
    )


def _find_fastest_shuttle_rides(calls: DataFrame, visits: DataFrame) -> DataFrame:
    """Find the fastest ride per station pair on runs that go back and forth between the two.

    Each arrival at the destination is paired only with the latest prior departure from the origin.
    """
    is_revisited = (F.col("first_departs") < F.col("last_departs")) | (
        F.col("first_arrives") < F.col("last_arrives")
    )
    shuttle_visits = visits.join(
        visits.where(is_revisited).select(*RUN_KEY), list(RUN_KEY), "left_semi"
    )
    pairs = measured(
        _find_served_pairs(shuttle_visits)
        .where(F.isnull("fastest"))
        .select(*RUN_KEY, *SEGMENT)
    )

    def join_calls_to_pairs(station_col: str, row_type: str) -> DataFrame:
        endpoint_calls = calls.where(F.col("row_type") == row_type).withColumnRenamed(
            STATION, station_col
        )
        return endpoint_calls.join(pairs, [*RUN_KEY, station_col])

    events = join_calls_to_pairs("from_station", DEPARTURE).unionByName(
        join_calls_to_pairs("to_station", ARRIVAL)
    )
    time = F.col("scheduled_time")
    is_departure = F.col("row_type") == DEPARTURE
    return (
        OrderedGroups.of(
            events.distinct(), [*RUN_KEY, *SEGMENT], ["scheduled_time", "row_type"]
        )
        .with_max_before("left", F.when(is_departure, time))
        .rows.where(~is_departure)
        .groupBy(*SEGMENT)
        .agg(F.min(time - F.col("left")).alias("fastest"))
    )


def summarize_direct_services(standard: DataFrame) -> DataFrame:
    """Compute the run count, service days and duration range per directly served station pair."""
    calls = checkpoint(get_passenger_calls(standard))
    visits = checkpoint(_aggregate_visits(calls))
    epoch_day = F.unix_date("departure_date")
    day_bit = F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), F.pmod(epoch_day, 2**_DAY_BLOCK_BITS)
    )
    block_stats = (
        _find_served_pairs(visits)
        .groupBy(*SEGMENT, F.shiftright(epoch_day, _DAY_BLOCK_BITS).alias("day_block"))
        .agg(
            F.count("*").alias("runs"),
            F.bit_count(F.bit_or(day_bit)).alias("days"),
            F.min("fastest").alias("fastest"),
            F.max("slowest").alias("slowest"),
        )
        .unionByName(
            _find_fastest_shuttle_rides(calls, visits), allowMissingColumns=True
        )
    )
    return block_stats.groupBy(*SEGMENT).agg(
        F.sum("runs").alias("runs"),
        F.sum("days").alias("service_days"),
        F.min("fastest").cast("bigint").alias("fastest_seconds"),
        F.max("slowest").cast("bigint").alias("slowest_seconds"),
    )


def compute_min_ride_times(standard: DataFrame, origin: str | None) -> DataFrame:
    """Compute the minimum ride time from ``origin`` to each reachable station, excluding waits."""
    edges = summarize_direct_services(standard).select(
        F.col("from_station").alias("src"),
        F.col("to_station").alias("dst"),
        F.col("fastest_seconds").alias("cost"),
        F.lit(1).alias("hops"),
    )
    source_nodes = standard.sparkSession.range(1).select(
        F.lit(origin).cast("string").alias("node")
    )
    return shortest_paths(checkpoint(edges), source_nodes.dropna()).select(
        F.col("node").alias(STATION),
        F.col("cost").alias("riding_seconds"),
        F.col("hops").cast("int").alias("rides"),
    )


def compute_earliest_arrivals(
    standard: DataFrame,
    origin: str | None,
    start_hour: int = 4,
    transfer_minutes: int = 5,
) -> DataFrame:
    """Compute the earliest scheduled arrival from ``origin`` per departure date and station.

    Each round allows one more ride: runs are boarded at the first call that can be caught from a
    newly reached station, and their later arrivals update the best known times. All dates are
    processed together (based on Delling et al., RAPTOR, 2012).
    """
    key_columns = ["departure_date", STATION]
    time = F.col("scheduled_time")
    calls = checkpoint(get_passenger_calls(standard))
    departures = calls.where(F.col("row_type") == DEPARTURE)
    arrivals = calls.where(
        (F.col("row_type") == ARRIVAL) & (F.col(STATION) != F.lit(origin))
    )

    def find_reachable_arrivals(boardable_departures: DataFrame) -> DataFrame:
        boarding_times = boardable_departures.groupBy(*RUN_KEY).agg(
            F.min(time).alias("boarded")
        )
        reachable_arrivals = lookup_join(
            arrivals, measured(boarding_times), RUN_KEY
        ).where(time > F.col("boarded"))
        return reachable_arrivals.select(*key_columns, time.alias("offered"))

    start_time = F.col("departure_date").cast("timestamp_ntz") + minutes(
        60 * start_hour
    )
    boardable_departures = departures.where(
        (F.col(STATION) == F.lit(origin)) & (time >= start_time)
    )
    best_arrivals = arrivals.select(*key_columns, time.alias("earliest_arrival")).limit(
        0
    )
    while True:
        best_time = F.min("earliest_arrival")
        candidate_time = F.min("offered")
        merged = checkpoint(
            best_arrivals.unionByName(
                find_reachable_arrivals(boardable_departures), allowMissingColumns=True
            )
            .groupBy(*key_columns)
            .agg(
                F.least(best_time, candidate_time).alias("earliest_arrival"),
                (best_time.isNull() | (candidate_time < best_time)).alias("improved"),
            )
        )
        best_arrivals = merged.drop("improved")
        improved_arrivals = merged.where("improved")
        improved_bytes = estimate_max_bytes(improved_arrivals)
        if not improved_bytes:
            return best_arrivals
        transfers = lookup_join(
            departures,
            broadcast_if_small(improved_arrivals, improved_bytes),
            key_columns,
        )
        boardable_departures = transfers.where(
            time >= F.col("earliest_arrival") + minutes(transfer_minutes)
        )
