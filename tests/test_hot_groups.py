"""Test that operators that split skewed groups match a plain window over the whole group."""

from __future__ import annotations

import math
from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from railhouse.analytics import routes
from railhouse.catalog import get_reference_sql, discover_queries
from railhouse.layout import nullable_struct
from railhouse.network.journeys import summarize_direct_services
from railhouse.operators.ordered import OrderedGroups
from railhouse.operators.quantiles import with_quantiles
from railhouse.operators.skew import lookup_join
from railhouse.schemas import LONG, STANDARD_SCHEMA, TEXT
from tests.builders import make_df, stored_row, collect_sorted
from tests.comparison import assert_matches_sql

pytestmark = pytest.mark.usefixtures("like_a_cluster")

ROW_COUNT = 800


@pytest.fixture
def skewed(spark):
    """Return a DataFrame with one hot key and a long run of null values."""
    rng = Random(3)
    rows = [
        {
            "key": rng.choice(["hot"] * 9 + ["a", "z", None]),
            "place": position,
            "value": (
                None if 200 < position < 600 else rng.choice([None, rng.randrange(99)])
            ),
        }
        for position in rng.sample(range(ROW_COUNT), ROW_COUNT)
    ]
    return make_df(spark, rows, nullable_struct(key=TEXT, place=LONG, value=LONG))


def test_sliced_scans_match_window_functions(skewed):
    value = F.col("value")
    window = Window.partitionBy("key").orderBy("place")
    preceding = window.rowsBetween(Window.unboundedPreceding, -1)
    following = window.rowsBetween(1, Window.unboundedFollowing)
    expected_df = skewed.select(
        "*",
        F.max(value).over(preceding),
        F.last(value, ignorenulls=True).over(preceding),
        F.first(value, ignorenulls=True).over(following),
        F.row_number().over(window),
    )
    actual = (
        OrderedGroups.of(skewed, ["key"], ["place"])
        .with_max_before("greatest", value)
        .with_previous("previous", value)
        .with_next("next", value)
        .with_row_number("number")
    )
    assert collect_sorted(actual.rows) == collect_sorted(expected_df)


def test_with_next_skips_filtered_out_rows(skewed):
    not_null = F.col("value").isNotNull()
    actual = (
        OrderedGroups.of(skewed, [], ["place"])
        .where(not_null)
        .with_next("next", F.col("place"))
    )
    positions = [
        position for (position,) in collect_sorted(skewed.where(not_null), "place")
    ]
    assert collect_sorted(actual.rows, "place", "next") == list(
        zip(positions, [*positions[1:], None])
    )


def test_hot_group_is_spread_across_slices(skewed):
    sliced_df = OrderedGroups.of(skewed, ["key"], ["place"]).sliced
    assert (
        max(size for _, size in sliced_df.groupBy("_slice").count().collect())
        < ROW_COUNT / 4
    )


def test_lookup_join_matches_null_keys(skewed):
    joined_df = lookup_join(skewed, skewed.groupBy("key").count(), ["key"])
    expected_df = skewed.withColumn(
        "count", F.count("*").over(Window.partitionBy("key"))
    )
    assert collect_sorted(joined_df) == collect_sorted(expected_df)


def test_lookup_join_allows_aqe_skew_join_optimization(spark, configure, capsys):
    configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k")
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    df = spark.range(50_000).withColumn("key", F.greatest("id", F.lit(45_000)))
    joined_df = lookup_join(df, df.groupBy("key").count(), ["key"])
    joined_df.collect()
    joined_df.explain()
    assert "skew=true" in capsys.readouterr().out


def test_histogram_quantiles_match_nearest_rank_quantiles(skewed):
    percents = {"p1": 1, "p50": 50, "p90": 90, "p100": 100}
    histogram_df = skewed.groupBy("key", "value").count()
    result_df = with_quantiles(histogram_df, ["key"], "value", "count", percents)
    pairs = collect_sorted(skewed.where("value IS NOT NULL"), "key", "value")
    for key, *quantiles in set(collect_sorted(result_df, "key", *percents)):
        values = [value for row_key, value in pairs if row_key == key]
        ranks = [
            math.ceil(percent * len(values) / 100) for percent in percents.values()
        ]
        assert quantiles == [values[rank - 1] for rank in ranks]


@pytest.mark.parametrize(
    "name",
    [
        "train_run_summary",
        "train_legs",
        "track_occupancy_conflicts",
        "direct_journey_times",
    ],
)
def test_route_queries_match_sql_when_runs_are_chunked(
    spark, odd_data, monkeypatch, name
):
    monkeypatch.setattr(routes, "STRETCH_ROWS", 2)
    query = discover_queries()[name]
    assert_matches_sql(query(spark, odd_data), get_reference_sql(query), odd_data)


@pytest.fixture
def shuttle(spark):
    """Return a 32,000-row run looping over four stations, with 5-minute legs and 1-minute stops."""
    row_types = ("ARRIVAL", "DEPARTURE")
    events = (
        ("ABCD"[n // 2 % 4], row_types[n % 2], n // 2 * 6 + n % 2)
        for n in range(32_000)
    )
    return make_df(spark, (stored_row(1, *event) for event in events), STANDARD_SCHEMA)


def test_chunking_long_route_preserves_all_legs(shuttle, monkeypatch):
    monkeypatch.setattr(routes, "STRETCH_ROWS", 500)
    chunk_sizes = (
        routes.split_routes_into_chunks(shuttle).groupBy("stretch").count().collect()
    )
    assert max(size for _, size in chunk_sizes) < 4000
    assert routes.legs(shuttle).where("scheduled_seconds = 300").count() == 15_999


def test_shuttle_direct_services_use_slices_of_linear_size(shuttle, monkeypatch):
    original_of, slice_sizes = OrderedGroups.of, []

    def record_slice_sizes(*args):
        groups = original_of(*args)
        slice_sizes.extend(
            size for _, size in groups.sliced.groupBy("_slice").count().collect()
        )
        return groups

    monkeypatch.setattr(OrderedGroups, "of", record_slice_sizes)
    from_a_df = summarize_direct_services(shuttle).where("from_station = 'A'")
    assert collect_sorted(from_a_df, "to_station", "runs", "fastest_seconds") == [
        ("B", 1, 5 * 60),
        ("C", 1, 11 * 60),
        ("D", 1, 17 * 60),
    ]
    assert sum(slice_sizes) == 3 * 32_000 and max(slice_sizes) < sum(slice_sizes) / 4
