"""Validate the columns of any table against caller-supplied date and time patterns."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The feed's expected formats, as Spark datetime patterns.
DATE_PATTERN = "yyyy-MM-dd"
TIME_PATTERN = "yyyy-MM-dd'T'HH:mm:ss.SSSX"

FEED_PATTERNS = {
    "departure_date": DATE_PATTERN,
    "timetable_acceptance_date": TIME_PATTERN,
    "scheduled_time": TIME_PATTERN,
    "live_estimate_time": TIME_PATTERN,
    "actual_time": TIME_PATTERN,
    "train_ready.ready_timestamp": TIME_PATTERN,
}


def violates_pattern(text: Column, pattern: str) -> Column:
    """Return whether ``text`` is non-null and fails to parse with ``pattern``. Never null."""
    return text.isNotNull() & F.try_to_timestamp(text, F.lit(pattern)).isNull()


def count_pattern_errors(df: DataFrame, patterns: Mapping[str, str]) -> DataFrame:
    """Count non-null values and format errors per column or nested field, in a single pass."""
    count_structs = (
        F.struct(
            F.lit(name.rpartition(".")[2]).alias("column_name"),
            F.lit(pattern).alias("pattern"),
            F.count(name).alias("filled_rows"),
            F.count_if(violates_pattern(F.col(name), pattern)).alias("format_errors"),
        )
        for name, pattern in patterns.items()
    )
    return df.agg(F.array(*count_structs).alias("counts")).select(F.inline("counts"))
