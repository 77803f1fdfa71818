"""Punctuality and delay metrics by station, operator, segment, train and cause."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from railhouse.analytics.routes import (
    ON_TIME_MINUTES,
    SEGMENT,
    legs,
    observed_delay,
    summarize_runs,
)
from railhouse.functions.logic import is_true, all_not_null, safe_divide, total
from railhouse.functions.times import (
    to_utc_date,
    exact_seconds,
    parse_time,
    whole_seconds,
)
from railhouse.operators.quantiles import with_quantiles
from railhouse.schemas import ARRIVAL

# Accuracy for percentile_approx; the relative rank error is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1000


def _count_on_time(delay: Column) -> Column:
    return F.count_if(delay <= ON_TIME_MINUTES)


def aggregate_arrivals_by_station_and_day(standard: DataFrame) -> DataFrame:
    """Aggregate cancellations, punctuality and mean delay for passenger arrivals."""
    arrivals = standard.where(
        (F.col("row_type") == ARRIVAL)
        & F.col("commercial_stop")
        & all_not_null("station_short_code", "scheduled_time")
    )
    delay = F.when(~is_true("cancelled"), observed_delay())
    service_day = to_utc_date("scheduled_time").alias("service_day")
    return arrivals.groupBy("station_short_code", service_day).agg(
        F.count("*").alias("arrivals"),
        F.count_if("cancelled").alias("cancelled_arrivals"),
        F.count(delay).alias("measured"),
        _count_on_time(delay).alias("on_time"),
        safe_divide(_count_on_time(delay), F.count(delay)).alias("punctuality"),
        F.avg(delay).alias("mean_delay"),
    )


def aggregate_runs_by_operator_and_week(standard: DataFrame) -> DataFrame:
    """Aggregate cancellations and punctuality at the destination. Weeks start on Monday."""
    not_cancelled = ~is_true("train_cancelled")
    delay = F.when(not_cancelled, F.col("final_delay"))
    week = F.trunc("departure_date", "week").alias("week_start")
    return (
        summarize_runs(standard)
        .groupBy(week, "operator_short_code", "train_category")
        .agg(
            F.count("*").alias("runs"),
            F.count_if(~not_cancelled).alias("cancelled_runs"),
            F.count_if(not_cancelled & (F.col("cancelled_rows") > 0)).alias(
                "partly_cancelled_runs"
            ),
            F.count(delay).alias("measured_runs"),
            safe_divide(_count_on_time(delay), F.count(delay)).alias("punctuality"),
            F.avg(delay).alias("mean_final_delay"),
        )
    )


def compute_running_times(standard: DataFrame) -> DataFrame:
    """Compute exact median and p90 running times and total delay gained per segment."""
    measured = F.when(F.col("actual_seconds") >= 0, F.col("actual_seconds")).alias(
        "measured"
    )
    histogram = (
        legs(standard)
        .groupBy(*SEGMENT, "scheduled_seconds", measured)
        .agg(F.count("*").alias("legs"), F.sum("delay_gained").alias("delay_gained"))
    )
    scheduled_quantiles = {"median_scheduled_seconds": 50}
    actual_quantiles = {"median_actual_seconds": 50, "p90_actual_seconds": 90}
    histogram = with_quantiles(
        histogram, SEGMENT, "scheduled_seconds", "legs", scheduled_quantiles
    )
    histogram = with_quantiles(histogram, SEGMENT, "measured", "legs", actual_quantiles)
    return histogram.groupBy(*SEGMENT).agg(
        F.sum("legs").alias("legs"),
        total(F.when(all_not_null("measured"), F.col("legs"))).alias("measured_legs"),
        *(
            F.max(name).alias(name)
            for name in (*scheduled_quantiles, *actual_quantiles)
        ),
        total("delay_gained").alias("total_delay_gained"),
    )


def compute_delay_percentiles(standard: DataFrame) -> DataFrame:
    """Compute approximate p50, p90 and p99 delays per station, in seconds."""
    delay = whole_seconds("scheduled_time", "actual_time")
    percentiles = (50, 90, 99)
    approx_delays = F.percentile_approx(
        delay, [p / 100 for p in percentiles], _QUANTILE_ACCURACY
    )
    return (
        standard.where(
            all_not_null("station_short_code", "scheduled_time", "actual_time")
        )
        .groupBy("station_short_code")
        .agg(
            F.count("*").alias("measured"),
            *(
                approx_delays[i].alias(f"p{p}_seconds")
                for i, p in enumerate(percentiles)
            ),
        )
    )


def find_late_streaks(standard: DataFrame, min_runs: int = 3) -> DataFrame:
    """Find streaks of consecutive measured runs that ended late, per train number.

    A train number has at most one run per day, which bounds the window partition size.
    """
    is_late = F.col("final_delay") > ON_TIME_MINUTES
    train_window = Window.partitionBy("train_number").orderBy("departure_date")
    streaks = (
        summarize_runs(standard)
        .where(all_not_null("final_delay"))
        .withColumn("punctual_so_far", F.count_if(~is_late).over(train_window))
        .where(is_late)
        .groupBy("train_number", "punctual_so_far")
        .agg(
            F.min("departure_date").alias("first_date"),
            F.max("departure_date").alias("last_date"),
            F.count("*").alias("late_runs"),
            F.sum("final_delay").alias("total_delay"),
            F.max("final_delay").alias("worst_delay"),
        )
    )
    return streaks.where(F.col("late_runs") >= min_runs).drop("punctual_so_far")


def rank_delay_causes(standard: DataFrame) -> DataFrame:
    """Rank causes by total delay per operator. Each distinct cause gets its row's full delay."""
    code_fields = ("category_code", "detailed_category_code")
    cause_codes = F.transform(
        F.array_compact("causes"),
        lambda cause: F.struct(*(cause[c].alias(c) for c in code_fields)),
    )
    mention_count = F.size(F.filter("listed", lambda x: x == F.col("cause")))
    causes = (
        standard.where(F.size("causes") > 0)
        .withColumn("listed", cause_codes)
        .withColumn("cause", F.explode(F.array_distinct("listed")))
        .groupBy("operator_short_code", *(f"cause.{field}" for field in code_fields))
        .agg(
            F.sum(mention_count).alias("mentions"),
            F.count("*").alias("stop_rows"),
            F.sum(F.greatest("difference_in_minutes", F.lit(0))).alias("delay_minutes"),
        )
    )
    operator_window = Window.partitionBy("operator_short_code").orderBy(
        F.desc("delay_minutes")
    )
    return causes.withColumn("cause_rank", F.rank().over(operator_window))


def compute_ready_lead_times(standard: DataFrame) -> DataFrame:
    """Compute the lead time from train-ready notice to scheduled time, per operator and source."""
    lead_seconds = F.col("lead")
    return (
        standard.where(all_not_null("train_ready"))
        .withColumn("ready_at", parse_time(F.col("train_ready.ready_timestamp")))
        .withColumn("lead", exact_seconds("ready_at", "scheduled_time"))
        .groupBy("operator_short_code", "train_ready.ready_source")
        .agg(
            F.count("*").alias("notices"),
            F.count_if("train_ready.accepted").alias("accepted_notices"),
            F.count(lead_seconds).alias("timed_notices"),
            F.count_if(lead_seconds < 0).alias("late_notices"),
            safe_divide(F.sum(lead_seconds), F.count(lead_seconds)).alias(
                "mean_lead_seconds"
            ),
        )
    )
