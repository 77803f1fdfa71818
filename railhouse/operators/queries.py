"""Named queries for the transformations between the log and the standard zone."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from railhouse.operators.inference import infer_field_types, infer_stop_rows
from railhouse.operators.messages import (
    latest_message_per_run,
    parse_messages,
    stop_count,
    stop_rows,
)
from railhouse.operators.standardize import (
    convert_with_failure_counts,
    summarize_surrogate_keys,
)
from railhouse.schemas import (
    CONVERTED_FIELDS,
    LOG_POSITION,
    NATURAL_KEY,
    STOP_ROWS_SCHEMA,
    TIMETABLE_COLUMN,
    TRAIN_FIELDS,
)
from railhouse.sources.snapshot import Snapshot


def scan_log_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every log message as text, with its position and timestamp."""
    return Snapshot(spark, data_dir).messages()


def parse_train_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each log message's train fields and stop count; all are null if it is malformed."""
    trains = parse_messages(
        Snapshot(spark, data_dir).messages(), [*TRAIN_FIELDS, TIMETABLE_COLUMN]
    )
    return trains.select(
        *LOG_POSITION, "message_timestamp", *TRAIN_FIELDS, stop_count()
    )


def flatten_stop_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per timetable element; a message with none still produces one row."""
    return stop_rows(Snapshot(spark, data_dir).messages()).select(
        *STOP_ROWS_SCHEMA.names
    )


def infer_message_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every JSON path in the log, with a type compatible with all of its values."""
    return infer_field_types(Snapshot(spark, data_dir).messages())


def flatten_with_inferred_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stop rows with a column for every field found in the log, declared or not."""
    return infer_stop_rows(Snapshot(spark, data_dir).messages())


def stop_surrogate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows, natural keys and departure dates for each stop id."""
    messages = Snapshot(spark, data_dir).messages()
    return summarize_surrogate_keys(
        stop_rows(messages, [*NATURAL_KEY, "departure_date"])
    )


def latest_train_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest message and the message count for each run."""
    return latest_message_per_run(Snapshot(spark, data_dir).messages())


def cast_stop_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast each stop row's date and time fields, and count the failed conversions."""
    stops = stop_rows(Snapshot(spark, data_dir).messages(), CONVERTED_FIELDS)
    converted_df = convert_with_failure_counts(stops)
    return converted_df.select(
        *LOG_POSITION, "row_index", *CONVERTED_FIELDS, "lost_values"
    )
