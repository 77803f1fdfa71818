"""Drill-downs for the quality report: the fields, keys and raw values that fail its checks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railhouse.functions.json_text import is_malformed_object
from railhouse.functions.logic import absent, safe_divide
from railhouse.functions.repair import repair_code, repair_date, repair_time
from railhouse.functions.times import (
    is_malformed_date,
    is_malformed_time,
    parse_date,
    parse_time,
)
from railhouse.operators.columns import with_computed_once
from railhouse.operators.messages import parse_messages, stop_count, stop_rows
from railhouse.quality.report import CRITICAL_FIELDS
from railhouse.schemas import (
    LOG_POSITION,
    NATURAL_KEY,
    STOP_FIELDS,
    TIMETABLE_COLUMN,
    TRAIN_FIELDS,
)

# Every timestamp string field of a stop row, mapped to its column path.
TIME_STRING_FIELDS = {
    "scheduled_time": "scheduled_time",
    "live_estimate_time": "live_estimate_time",
    "actual_time": "actual_time",
    "timetable_acceptance_date": "timetable_acceptance_date",
    "ready_timestamp": "train_ready.ready_timestamp",
}


def _first_last_seen_aggs() -> list[Column]:
    timestamp = F.col("message_timestamp")
    return [F.min(timestamp).alias("first_seen"), F.max(timestamp).alias("last_seen")]


def find_dead_letters(messages_df: DataFrame) -> DataFrame:
    """Return the messages from which no field can be parsed, each with a ``reason``."""
    raw_json = F.col("text")
    fields = [*TRAIN_FIELDS, TIMETABLE_COLUMN]
    reason = (
        F.when(raw_json.isNull(), "no_value")
        .when(~raw_json.rlike(r"\S"), "blank")
        .when(~raw_json.rlike(r"\A\s*\{"), "not_an_object")
        .when(is_malformed_object(raw_json), "broken_object")
        .otherwise("no_known_field")
    )
    trains_df = parse_messages(
        messages_df.withColumn("text", F.col("json_value")), fields
    )
    return trains_df.where(absent(*fields)).select(
        *LOG_POSITION,
        "message_timestamp",
        reason.alias("reason"),
        raw_json.alias("json_value"),
    )


def count_nulls_by_field(messages_df: DataFrame) -> DataFrame:
    """Count nulls in each stop row field. Empty strings and arrays do not count as missing."""
    fields = [*TRAIN_FIELDS, *STOP_FIELDS]
    counts_df = stop_rows(messages_df).agg(
        F.count("*").alias("total_rows"),
        *((F.count("*") - F.count(field)).alias(field) for field in fields),
    )
    return counts_df.unpivot(
        "total_rows", fields, "column_name", "missing_rows"
    ).select(
        "column_name",
        "total_rows",
        "missing_rows",
        safe_divide(F.col("missing_rows"), F.col("total_rows")).alias("missing_share"),
        F.col("column_name").isin(*CRITICAL_FIELDS).alias("is_critical"),
    )


def find_duplicate_keys(messages_df: DataFrame) -> DataFrame:
    """Return natural keys that occur in multiple stop rows, with row and message counts."""
    message_id = F.struct(*LOG_POSITION)
    key_counts_df = (
        stop_rows(messages_df, NATURAL_KEY)
        .groupBy(*NATURAL_KEY)
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct(message_id).alias("message_count"),
            *_first_last_seen_aggs(),
        )
    )
    return key_counts_df.where(F.col("row_count") > 1)


def find_unparseable_times(messages_df: DataFrame) -> DataFrame:
    """Count unparseable timestamp strings: ``malformed``, or well-formed but with an ``offset``."""
    stops_df = stop_rows(
        messages_df, {path.split(".")[0] for path in TIME_STRING_FIELDS.values()}
    )
    raw_times_df = stops_df.select(
        *(F.col(path).alias(name) for name, path in TIME_STRING_FIELDS.items())
    )
    raw_text = F.col("raw_text")
    counts_df = (
        raw_times_df.unpivot([], list(TIME_STRING_FIELDS), "field_name", "raw_text")
        .where(raw_text.isNotNull() & parse_time(raw_text).isNull())
        .groupBy("field_name", "raw_text")
        .agg(F.count("*").alias("row_count"))
    )
    error_type = F.when(is_malformed_time(raw_text), "malformed").otherwise("offset")
    return counts_df.select(
        "field_name", "raw_text", error_type.alias("verdict"), "row_count"
    )


def find_malformed_dates(messages_df: DataFrame) -> DataFrame:
    """Return malformed departure date strings with their stop row and message counts."""
    trains_df = parse_messages(messages_df, ["departure_date", TIMETABLE_COLUMN])
    return (
        trains_df.where(is_malformed_date(F.col("departure_date")))
        .groupBy(F.col("departure_date").alias("raw_text"))
        .agg(
            F.sum(F.greatest(stop_count(), F.lit(1))).alias("row_count"),
            F.count("*").alias("message_count"),
            *_first_last_seen_aggs(),
        )
    )


def repair_stops(stops_df: DataFrame) -> DataFrame:
    """Leniently parse each stop row's date, station, type and scheduled time.

    ``was_repaired`` flags rows in which a code changed or a value that fails strict parsing was
    recovered.
    """
    repair_exprs = {
        "departure_date": repair_date(F.col("departure_date")),
        "station_short_code": repair_code(F.col("station_short_code")),
        "row_type": repair_code(F.col("row_type")),
        "scheduled_time": repair_time(F.col("scheduled_time")),
    }
    strict_values = F.struct(
        parse_date(F.col("departure_date")).alias("departure_date"),
        "station_short_code",
        "row_type",
        parse_time(F.col("scheduled_time")).alias("scheduled_time"),
    )
    for name in ("departure_date", "scheduled_time"):
        repair_exprs[name] = F.coalesce(F.col("_strict")[name], repair_exprs[name])
    repaired_df = with_computed_once(stops_df, "_strict", strict_values).withColumns(
        repair_exprs
    )
    return repaired_df.withColumn(
        "was_repaired", F.struct(*repair_exprs) != F.col("_strict")
    ).drop("_strict")
