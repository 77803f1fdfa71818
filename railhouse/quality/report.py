"""The quality report: missing critical fields, duplicate keys and malformed dates and times.

All counts come from a single pass, so they describe the same messages. Stop rows are first
aggregated by natural key; checks that depend only on the key then run once per key.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railhouse.functions.logic import labels_where, total
from railhouse.functions.times import is_malformed_date, is_malformed_time, time_literal
from railhouse.schemas import NATURAL_KEY

# Required stop row fields, mapped to their labels in a stored report.
CRITICAL_FIELDS = {
    "train_number": "trainNumber",
    "departure_date": "departureDate",
    "scheduled_time": "scheduledTime",
    "station_short_code": "stationShortCode",
    "row_type": "type",
}
# Format error labels in a stored report. They are misleading, but historical reports use them.
ANOMALY_LABELS = {
    "departure_date_format_errors": "departureTime_format_errors",
    "scheduled_time_format_errors": "arrivalTime_format_errors",
}
MISSING_LABELS = {f"missing_{field}": label for field, label in CRITICAL_FIELDS.items()}

TOTAL = "total_train_travel_records"
DUPLICATES = "duplicate_records"
COUNT_COLUMNS = (TOTAL, *MISSING_LABELS, DUPLICATES, *ANOMALY_LABELS)

# Errors that can differ between rows with the same natural key.
_DATE_ERROR_METRICS = ("missing_departure_date", "departure_date_format_errors")
# The row-level rejection reason for each format error metric.
_FAILURE_REASONS = {
    "departure_date_format_errors": "bad_departure_date",
    "scheduled_time_format_errors": "bad_scheduled_time",
}


def row_error_conditions() -> dict[str, Column]:
    """Map each row-level error metric to the condition matching the stop rows it counts."""
    return {
        **{f"missing_{field}": F.col(field).isNull() for field in CRITICAL_FIELDS},
        "departure_date_format_errors": is_malformed_date(F.col("departure_date")),
        "scheduled_time_format_errors": is_malformed_time(F.col("scheduled_time")),
    }


def compute_quality_counts(stops_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the report's counts per group.

    Without ``by``, returns a single row, which is all zeros for empty input.
    ``duplicate_records`` counts duplicated keys, not extra rows.
    """
    error_conditions = row_error_conditions()
    row_count = F.col("rows")
    date_conditions = {name: error_conditions.pop(name) for name in _DATE_ERROR_METRICS}
    key_counts_df = stops_df.groupBy(*by, *NATURAL_KEY).agg(
        F.count("*").alias("rows"),
        *(
            F.count_if(condition).alias(name)
            for name, condition in date_conditions.items()
        ),
    )
    counts_df = key_counts_df.groupBy(*by).agg(
        total(row_count).alias(TOTAL),
        F.count_if(row_count > 1).alias(DUPLICATES),
        *(total(name).alias(name) for name in date_conditions),
        *(
            total(F.when(condition, row_count)).alias(name)
            for name, condition in error_conditions.items()
        ),
    )
    return counts_df.select(*by, *COUNT_COLUMNS)


def counts_to_report(counts_df: DataFrame, generated_at: datetime) -> DataFrame:
    """Convert flat counts to the quality zone schema."""

    def build_count_map(labels: dict[str, str]) -> Column:
        return F.create_map(
            *chain(*((F.lit(label), name) for name, label in labels.items()))
        )

    return counts_df.select(
        time_literal(generated_at).alias("data_quality_generation_time"),
        TOTAL,
        build_count_map(MISSING_LABELS).alias("missing_values"),
        DUPLICATES,
        build_count_map(ANOMALY_LABELS).alias("anomalies"),
    )


def report_to_counts(reports_df: DataFrame) -> DataFrame:
    """Flatten stored reports into counts. This is the inverse of :func:`counts_to_report`."""
    count_exprs = {
        name: F.col(column)[label]
        for column, labels in (
            ("missing_values", MISSING_LABELS),
            ("anomalies", ANOMALY_LABELS),
        )
        for name, label in labels.items()
    }
    return reports_df.withColumns(count_exprs).select(*COUNT_COLUMNS)


def failed_checks() -> Column:
    """Return the comma-separated names of the row-level checks that a stop row fails."""
    checks = {
        _FAILURE_REASONS.get(name, name): condition
        for name, condition in row_error_conditions().items()
    }
    return F.concat_ws(",", *labels_where(checks))
