"""Test that models beat a constant baseline on held-out days and have no target leakage."""

from __future__ import annotations

from datetime import date, timedelta
from statistics import mean, median

import numpy as np
import pytest
from pyspark.sql import functions as F

from railhouse.analytics.queries import train_run_summary
from railhouse.models import queries
from railhouse.models.anomalies import find_anomalous_runs
from railhouse.models.causes import suggest_causes
from railhouse.models.delays import forecast_final_delay, forecast_lateness
from railhouse.models.profiles import SHARE_START_HOURS, cluster_profiles
from railhouse.models.queries import CUTOFF_DATE
from railhouse.schemas import RUN_KEY, STANDARD_SCHEMA, STOP_ID
from railhouse.sources.snapshot import Snapshot
from tests.builders import timestamp_at, make_df, stored_row, collect_sorted

LONG_AGO = date(2000, 1, 1)


@pytest.fixture(params=["usual_data", "large_data"])
def data(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def odd_rows(spark, odd_data):
    return Snapshot(spark, odd_data).standard()


def test_final_delay_forecast_beats_median_baseline(spark, data):
    runs_df = train_run_summary(spark, data).dropna(
        subset=["start_delay", "final_delay"]
    )
    training_df = runs_df.where(
        (F.col("departure_date") < CUTOFF_DATE) & (F.col("route_rows") >= 2)
    )
    baseline = median(run.final_delay for run in training_df.collect())
    held_out = queries.predict_final_delay(spark, data).collect()
    assert min(run.departure_date for run in held_out) == CUTOFF_DATE
    mae = mean(abs(run.predicted_delay - run.final_delay) for run in held_out)
    assert mae < 0.95 * mean(abs(baseline - run.final_delay) for run in held_out)


def test_late_runs_get_higher_probabilities(spark, data):
    held_out = queries.predict_late_runs(spark, data).collect()
    late_probs = np.array([run.late_probability for run in held_out if run.is_late])
    on_time_probs = np.array(
        [run.late_probability for run in held_out if not run.is_late]
    )
    assert (np.sign(late_probs[:, None] - on_time_probs).mean() + 1) / 2 >= 0.6


def test_suggested_causes_beat_majority_class_baseline(spark, data):
    training_df = (
        Snapshot(spark, data).standard().where(F.col("departure_date") < CUTOFF_DATE)
    )
    baseline = training_df.agg(F.mode(F.get("causes", 0)["category_code"])).first()[0]
    held_out = (
        queries.predict_missing_causes(spark, data)
        .dropna(subset="known_category")
        .collect()
    )
    correct_count = sum(
        row.predicted_category == row.known_category for row in held_out
    )
    assert correct_count > sum(row.known_category == baseline for row in held_out)


def test_clusters_explain_sufficient_variance(spark, data):
    stations = queries.cluster_station_profiles(spark, data).toPandas()
    shares = stations[list(SHARE_START_HOURS)]
    residuals = shares - shares.groupby(stations.cluster_id).transform("mean")
    assert set(stations.cluster_id) <= set(range(5))
    assert np.allclose(shares.sum(axis=1), 1)
    assert (residuals**2).values.sum() <= 0.6 * (
        (shares - shares.mean()) ** 2
    ).values.sum()


@pytest.mark.parametrize("count", [1, 3])
def test_identical_profiles_share_a_cluster_in_small_datasets(spark, count):
    rows = [stored_row(1, f"S{number}", "ARRIVAL", 250) for number in range(count)]
    clustered_df = cluster_profiles(make_df(spark, rows, STANDARD_SCHEMA))
    assert (
        collect_sorted(clustered_df, "movements", "share_04", "cluster_id")
        == [(1, 1.0, 0)] * count
    )


def assert_same_predictions(model, standard_df, modified_df, key_cols, prediction_col):
    def collect_predictions(df):
        return {
            row[:-1]: row[-1]
            for row in collect_sorted(model(df, CUTOFF_DATE), *key_cols, prediction_col)
        }

    before = collect_predictions(standard_df)
    after = collect_predictions(modified_df)
    assert before and None not in before.values()
    assert {key: after[key] for key in before} == pytest.approx(before)


def modify_from_cutoff(standard_df, column, value, condition=True):
    should_modify = (F.col("departure_date") >= CUTOFF_DATE) & condition
    return standard_df.withColumn(
        column, F.when(should_modify, value).otherwise(F.col(column))
    )


def test_final_delay_forecast_ignores_delays_after_run_start(spark, odd_data, odd_rows):
    starts_df = train_run_summary(spark, odd_data).select(*RUN_KEY, "scheduled_start")
    is_after_start = F.col("scheduled_time") > F.col("scheduled_start")
    increased_delay = F.col("difference_in_minutes") + 40
    joined_df = odd_rows.join(starts_df, list(RUN_KEY), "left")
    modified_df = modify_from_cutoff(
        joined_df, "difference_in_minutes", increased_delay, is_after_start
    )
    modified_df = modified_df.drop("scheduled_start")
    assert_same_predictions(
        forecast_final_delay, odd_rows, modified_df, RUN_KEY, "predicted_delay"
    )


def test_lateness_forecast_ignores_held_out_delays(odd_rows):
    increased_delay = F.col("difference_in_minutes") + 40
    modified_df = modify_from_cutoff(odd_rows, "difference_in_minutes", increased_delay)
    assert_same_predictions(
        forecast_lateness, odd_rows, modified_df, RUN_KEY, "late_probability"
    )


def test_cause_suggestions_ignore_held_out_causes(odd_rows):
    other_causes = F.from_json(
        F.lit('[{"category_code": "Z"}]'), STANDARD_SCHEMA["causes"].dataType
    )
    labeled_causes = F.transform(
        "causes", lambda cause: cause.withField("category_code", F.col("row_type"))
    )
    labeled_df = odd_rows.withColumn("causes", labeled_causes)
    modified_df = modify_from_cutoff(labeled_df, "causes", other_causes)
    assert_same_predictions(
        suggest_causes, labeled_df, modified_df, [STOP_ID], "predicted_category"
    )


def test_rare_category_is_suggested_with_sufficient_support(spark):
    def make_row(number, station, category, day=CUTOFF_DATE - timedelta(1)):
        causes = [{"category_code": category}]
        return stored_row(
            number, station, "ARRIVAL", 0, departure_date=day, causes=causes
        )

    rows = [make_row(n, "AAA", "A") for n in range(5000)] + [
        make_row(n, "BBB", "B") for n in range(20)
    ]
    rows += [make_row(n, "AAA", f"typo {n}") for n in range(400)]
    rows += [
        make_row(1, station, station, CUTOFF_DATE) for station in ("AAA", "BBB", "NEW")
    ]
    result_df = suggest_causes(make_df(spark, rows, STANDARD_SCHEMA), CUTOFF_DATE)
    assert collect_sorted(result_df.drop(STOP_ID)) == [
        ("AAA", "A"),
        ("BBB", "B"),
        ("NEW", "A"),
    ]


def test_final_delay_forecast_extrapolates_to_large_start_delays(spark):
    def make_run(number, start_delay, final_delay, day=CUTOFF_DATE - timedelta(1)):
        endpoints = ("A", "DEPARTURE", 0, start_delay), ("B", "ARRIVAL", 9, final_delay)
        for station, row_type, minute, delay in endpoints:
            observed = {
                "actual_time": timestamp_at(minute + delay),
                "difference_in_minutes": delay,
            }
            yield stored_row(
                number, station, row_type, minute, departure_date=day, **observed
            )

    training = [(n, n % 4, n % 4 + n % 3) for n in range(60)] + [(99, 0, 1440)]
    held_out = [(delay, delay, delay, CUTOFF_DATE) for delay in (180, 181, 600)]
    df = make_df(
        spark,
        [row for timing in training + held_out for row in make_run(*timing)],
        STANDARD_SCHEMA,
    )
    actual = dict(
        collect_sorted(
            forecast_final_delay(df, CUTOFF_DATE), "start_delay", "predicted_delay"
        )
    )
    assert actual == pytest.approx({180: 181, 181: 182, 600: 601}, abs=1.5)


def test_predictions_are_neutral_without_training_data(odd_rows):
    assert set(
        collect_sorted(forecast_final_delay(odd_rows, LONG_AGO), "predicted_delay")
    ) == {(0,)}
    assert set(
        collect_sorted(forecast_lateness(odd_rows, LONG_AGO), "late_probability")
    ) == {(0.5,)}
    assert set(
        collect_sorted(suggest_causes(odd_rows, LONG_AGO), "predicted_category")
    ) == {(None,)}


def test_detects_and_classifies_injected_disruptions_and_entry_errors(spark):
    def make_run(number, actual_delay, reported_delay):
        departure = {"actual_time": timestamp_at(300), "difference_in_minutes": 0}
        arrival = {
            "actual_time": timestamp_at(330 + actual_delay),
            "difference_in_minutes": reported_delay,
        }
        yield stored_row(number, "AAA", "DEPARTURE", 300, **departure)
        yield stored_row(number, "BBB", "ARRIVAL", 330, **arrival)

    # A delay of about 15 minutes is normal on this segment.
    baseline = [(number, 15 + number % 3, 15 + number % 3) for number in range(30)]
    anomalies = [(101, 55, 55), (102, 75, 15), (103, -45, None)]
    rows = [row for timing in baseline + anomalies for row in make_run(*timing)]
    rows.append(stored_row(104, "AAA", "DEPARTURE", 300))
    assert collect_sorted(
        find_anomalous_runs(make_df(spark, rows, STANDARD_SCHEMA)),
        "train_number",
        "verdict",
    ) == [
        (101, "disruption"),
        (102, "entry_error"),
        (103, "entry_error"),
    ]
