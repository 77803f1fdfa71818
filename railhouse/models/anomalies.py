"""Detect runs that deviate from the baseline running and dwell times of their route."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railhouse.analytics.routes import ROUTE_ORDER, SEGMENT, is_leg, build_route_steps
from railhouse.functions.logic import all_not_null
from railhouse.operators.skew import lookup_join, measured
from railhouse.schemas import ARRIVAL, DEPARTURE, RUN_KEY
from railhouse.scratch import checkpoint

# A step is anomalous if it is at least this many standard deviations and seconds from its baseline.
UNUSUAL_SCORE, UNUSUAL_SECONDS = 6.0, 600
_MIN_SPREAD_SECONDS = 30.0
# The interquartile range of a normal distribution, in standard deviations.
_IQR_PER_STDDEV = 1.349
# Delays are whole minutes, so their difference can disagree with the timestamps by this much.
_ROUNDING_SECONDS = 120


def _get_observed_steps(standard: DataFrame) -> DataFrame:
    """Return legs and dwells with both actual times, keeping negative durations for detection."""
    is_dwell = (
        (F.col("row_type") == ARRIVAL)
        & (F.col("next_row_type") == DEPARTURE)
        & (F.col("from_station") == F.col("to_station"))
    )
    steps = build_route_steps(standard).where(
        (is_leg() | is_dwell) & all_not_null("actual_seconds")
    )
    excess = (F.col("actual_seconds") - F.col("scheduled_seconds")).alias("excess")
    return steps.select(
        *RUN_KEY, *ROUTE_ORDER, *SEGMENT, "actual_seconds", "delay_gained", excess
    )


def _compute_baselines(steps: DataFrame, min_observations: int) -> DataFrame:
    """Compute the median and spread of actual minus scheduled duration per segment or station."""
    quartiles = F.percentile_approx("excess", [0.25, 0.5, 0.75], 1000)
    baselines = steps.groupBy(*SEGMENT).agg(
        F.count("*").alias("observations"),
        quartiles[1].alias("usual_excess"),
        ((quartiles[2] - quartiles[0]) / _IQR_PER_STDDEV).alias("spread"),
    )
    return baselines.where(F.col("observations") >= min_observations)


def find_anomalous_runs(standard: DataFrame, min_observations: int = 8) -> DataFrame:
    """Return each run with an anomalous step, along with its ``verdict`` and highest-scoring step.

    The verdict is ``entry_error`` if an anomalous step has a negative duration or is inconsistent
    with the delays reported by the feed, and ``disruption`` otherwise. Baselines use medians and
    quartiles, which are robust to outliers. Where fewer than ``min_observations`` steps were
    timed, each is compared with its scheduled duration instead of a baseline.
    """
    steps = checkpoint(_get_observed_steps(standard))
    deviation = F.col("excess") - F.zeroifnull("usual_excess")
    score = F.abs(deviation) / F.greatest("spread", F.lit(_MIN_SPREAD_SECONDS))
    is_anomalous = (score >= UNUSUAL_SCORE) & (F.abs(deviation) >= UNUSUAL_SECONDS)
    has_delay_mismatch = (
        F.abs(F.col("excess") - F.col("delay_gained") * 60.0) > _ROUNDING_SECONDS
    )
    is_entry_error = (F.col("actual_seconds") < 0) | has_delay_mismatch
    worst_step = F.struct(
        F.when(F.col("row_type") == ARRIVAL, "dwell")
        .otherwise("leg")
        .alias("step_kind"),
        *SEGMENT,
        "scheduled_time",
        (F.col("actual_seconds") - deviation).alias("expected_seconds"),
        "actual_seconds",
    )
    runs = (
        lookup_join(
            steps,
            measured(_compute_baselines(steps, min_observations)),
            SEGMENT,
            "left",
        )
        .where(is_anomalous)
        .groupBy(*RUN_KEY)
        .agg(
            F.when(F.bool_or(is_entry_error), "entry_error")
            .otherwise("disruption")
            .alias("verdict"),
            F.max(score).alias("anomaly_score"),
            F.count("*").alias("unusual_steps"),
            F.min_by(worst_step, F.struct(-score, *ROUTE_ORDER)).alias("worst"),
        )
    )
    return runs.select(*RUN_KEY, "verdict", "anomaly_score", "unusual_steps", "worst.*")
