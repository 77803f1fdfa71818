"""Linear interpolation of missing actual times."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railhouse.analytics.routes import ROUTE_ORDER, route_rows
from railhouse.functions.logic import absent, is_true, all_not_null
from railhouse.functions.times import from_micros, to_micros
from railhouse.operators.ordered import OrderedGroups
from railhouse.schemas import RUN_KEY, STOP_ID

_STOP_COLUMNS = (STOP_ID, *RUN_KEY, "station_short_code", "row_type", "scheduled_time")


def _micros_since_previous(prefix: str, time_col: str) -> Column:
    """Return microseconds since the previous observation, as a decimal so products are exact."""
    micros = to_micros(F.col(f"{prefix}{time_col}")) - to_micros(
        F.col(f"previous.{time_col}")
    )
    return micros.cast("decimal(19,0)")


def interpolate_missing_times(standard: DataFrame) -> DataFrame:
    """Interpolate a ``filled_time`` for non-cancelled route rows that have no actual time.

    Interpolates linearly by scheduled time between the previous and next observations (both are
    required) and floors to the second. If their scheduled times tie, uses the previous actual time.
    """
    stops = (
        route_rows(standard)
        .where(~is_true("cancelled"))
        .select(*_STOP_COLUMNS, "actual_time")
    )
    observation = F.when(
        all_not_null("actual_time"), F.struct(STOP_ID, "scheduled_time", "actual_time")
    )
    gaps = (
        OrderedGroups.of(stops, RUN_KEY, ROUTE_ORDER)
        .with_previous("previous", observation)
        .with_next("next", observation)
        .rows.where(absent("actual_time") & all_not_null("previous", "next"))
    )
    scheduled_span = F.nullifzero(_micros_since_previous("next.", "scheduled_time"))
    actual_span = _micros_since_previous("next.", "actual_time")
    numerator = actual_span * _micros_since_previous("", "scheduled_time")
    elapsed = F.call_function(
        "div", numerator - F.pmod(numerator, scheduled_span), scheduled_span
    )
    interpolated_micros = to_micros(F.col("previous.actual_time")) + F.zeroifnull(
        elapsed
    )
    return gaps.withColumn("exact", interpolated_micros).select(
        *_STOP_COLUMNS,
        F.col("previous")[STOP_ID].alias("previous_id"),
        F.col("next")[STOP_ID].alias("next_id"),
        from_micros(F.col("exact") - F.pmod("exact", F.lit(10**6))).alias(
            "filled_time"
        ),
    )
