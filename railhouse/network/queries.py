"""Named queries for graph analysis of the rail network."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from railhouse.network import journeys, structure
from railhouse.sources.snapshot import Snapshot


def direct_journey_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the frequency and travel times of direct services for each station pair."""
    return journeys.summarize_direct_services(Snapshot(spark, data_dir).standard())


def fastest_times_from_hub(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minimum ride time from the busiest station to every other, allowing transfers."""
    standard_df = Snapshot(spark, data_dir).standard()
    return journeys.compute_min_ride_times(
        standard_df, journeys.find_busiest_station(standard_df)
    )


def earliest_arrivals_from_hub(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the earliest arrival per day and station, leaving the busiest station from 04:00."""
    standard_df = Snapshot(spark, data_dir).standard()
    return journeys.compute_earliest_arrivals(
        standard_df, journeys.find_busiest_station(standard_df)
    )


def network_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the connected components of the station graph."""
    return structure.find_station_components(Snapshot(spark, data_dir).standard())


def station_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's centrality, weighted by train traffic."""
    return structure.compute_station_centrality(Snapshot(spark, data_dir).standard())


def knock_on_delay_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return incidents in which a delay propagated from one train to the next."""
    return structure.group_delay_incidents(Snapshot(spark, data_dir).standard())
