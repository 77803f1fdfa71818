"""Station connectivity and delay propagation graphs, built from train legs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railhouse.analytics.routes import SEGMENT, legs
from railhouse.analytics.stations import STATION
from railhouse.functions.logic import all_not_null, total
from railhouse.functions.times import minutes
from railhouse.operators.graph import connected_components, page_rank
from railhouse.operators.ordered import OrderedGroups
from railhouse.schemas import STOP_ID
from railhouse.scratch import checkpoint


def build_station_edges(standard_df: DataFrame) -> DataFrame:
    """Build directed edges between adjacent stations, weighted by leg count."""
    endpoints = F.col("from_station").alias("src"), F.col("to_station").alias("dst")
    return legs(standard_df).groupBy(*endpoints).agg(F.count("*").alias("weight"))


def find_station_components(standard_df: DataFrame) -> DataFrame:
    """Return each station's connected component, labelled by its minimum station code, and size."""
    return connected_components(build_station_edges(standard_df)).withColumnRenamed(
        "node", STATION
    )


def compute_station_centrality(standard_df: DataFrame) -> DataFrame:
    """Compute inbound and outbound leg counts and traffic-weighted PageRank for each station."""
    edges = checkpoint(build_station_edges(standard_df))
    node, weight = F.col("node"), F.col("weight")
    traffic = (
        edges.withColumn("node", F.explode(F.array("src", "dst")))
        .groupBy(node)
        .agg(
            total(F.when(F.col("dst") == node, weight)).alias("legs_in"),
            total(F.when(F.col("src") == node, weight)).alias("legs_out"),
        )
    )
    scored_df = traffic.join(page_rank(edges), "node")
    return scored_df.withColumnsRenamed({"node": STATION, "score": "importance"})


def group_delay_incidents(
    standard_df: DataFrame, headway_minutes: int = 3, min_delay_minutes: int = 3
) -> DataFrame:
    """Group runs into delay incidents, each identified by its earliest run.

    Two runs are connected if they arrived consecutively over the same segment, both late and
    within ``headway_minutes`` of each other.
    """
    arrival = F.struct(
        F.struct("departure_date", "train_number").alias("run"),
        F.col("next_actual_time").alias("time"),
        (F.col("next_delay") >= min_delay_minutes).alias("late"),
    )
    completed_legs = legs(standard_df).where(all_not_null("next_actual_time"))
    order_cols = ("next_actual_time", STOP_ID)
    arrivals = completed_legs.select(*SEGMENT, *order_cols, arrival.alias("own"))
    lagged_df = (
        OrderedGroups.of(arrivals, SEGMENT, order_cols)
        .with_previous("ahead", F.col("own"))
        .rows
    )
    within_headway = F.col("own.time") - F.col("ahead.time") <= minutes(headway_minutes)
    edges = lagged_df.where(
        within_headway & F.col("own.late") & F.col("ahead.late")
    ).select(F.col("own.run").alias("src"), F.col("ahead.run").alias("dst"))
    return connected_components(edges).select(
        "node.train_number",
        "node.departure_date",
        F.col("component.departure_date").alias("incident_date"),
        F.col("component.train_number").alias("incident_train"),
        F.col("component_size").alias("incident_runs"),
    )
