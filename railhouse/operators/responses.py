"""Convert API responses to messages, and rebuild messages from stored rows."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from railhouse.functions.json_text import split_array
from railhouse.functions.logic import all_not_null
from railhouse.functions.times import FEED_FORMATS
from railhouse.operators.columns import with_computed_once
from railhouse.operators.messages import message_text, parse_messages, stop_count
from railhouse.operators.skew import spread
from railhouse.schemas import (
    CONVERTED_FIELDS,
    RUN_KEY,
    STOP_FIELDS,
    STOP_ID,
    TIMETABLE_COLUMN,
    TIMETABLE_FIELD,
    TRAIN_FIELDS,
    TRAIN_JSON_SCHEMA,
)

PUBLISHED = "published"
# Reasons a response produces no messages, in evaluation order.
UNPUBLISHED_OUTCOMES = (
    "no_status",
    "error_status",
    "no_body",
    "not_a_json_array",
    "empty_array",
)
# Message lineage columns, also used to order messages with the same timestamp.
ORIGIN_COLUMNS = ("fetch_id", "element_index")

_MIN_HTTP_ERROR_STATUS = 400


def validate_responses(responses: DataFrame) -> DataFrame:
    """Replace each response body with its array ``elements`` and a validation ``outcome``.

    The outcome is ``PUBLISHED`` or the first failed check. ``elements`` is null unless the request
    succeeded and its body is a well-formed JSON array.
    """
    status = F.col("http_status")
    body = F.col("response_body")
    elements = F.when(status < _MIN_HTTP_ERROR_STATUS, split_array(body))
    with_elements = with_computed_once(responses, "elements", elements)
    failure_conditions = (
        status.isNull(),
        status >= _MIN_HTTP_ERROR_STATUS,
        body.isNull() | ~body.rlike(r"\S"),
        F.col("elements").isNull(),
        F.size("elements") == 0,
    )
    outcome = F.coalesce(
        *map(F.when, failure_conditions, UNPUBLISHED_OUTCOMES), F.lit(PUBLISHED)
    )
    return with_elements.withColumn("outcome", outcome).drop("response_body")


def explode_responses(validated_responses: DataFrame) -> DataFrame:
    """Explode validated responses into one message per element, timestamped with the fetch time."""
    return validated_responses.select(
        "fetch_id",
        F.col("fetched_at").alias("message_timestamp"),
        F.posexplode("elements").alias("element_index", "json_value"),
    )


def with_train_fields(records: DataFrame, fields: Collection[str]) -> DataFrame:
    """Decode each log record's payload into ``json_value`` and parse ``fields`` from it."""
    decoded = spread(records).withColumn("json_value", message_text())
    return parse_messages(decoded, fields).withColumn("json_value", message_text())


def describe_published(records: DataFrame) -> DataFrame:
    """Return each published message's lineage, timestamp, JSON, train, version and stop count."""
    train_columns = ("train_number", "train_version")
    return with_train_fields(records, [*train_columns, TIMETABLE_COLUMN]).select(
        *ORIGIN_COLUMNS, "message_timestamp", "json_value", *train_columns, stop_count()
    )


def _struct_with_json_names(
    columns: tuple[str, ...], json_schema: StructType
) -> Column:
    """Build a struct from ``columns`` using the feed's JSON field names, including nested ones."""
    values = (
        (
            F.col(column)
            if column in CONVERTED_FIELDS
            else F.col(column).cast(field.dataType)
        )
        for column, field in zip(columns, json_schema)
    )
    return F.struct(
        *(value.alias(name) for value, name in zip(values, json_schema.names))
    )


def nest_runs(standard_df: DataFrame) -> DataFrame:
    """Nest standard zone rows into one feed message per train run, reversing the flattening.

    The train fields and timestamp come from the run's latest row. Each group collects only the
    data for a single message.
    """
    train_struct = _struct_with_json_names(TRAIN_FIELDS, TRAIN_JSON_SCHEMA)
    stop_struct = _struct_with_json_names(
        STOP_FIELDS, TRAIN_JSON_SCHEMA[TIMETABLE_FIELD].dataType.elementType
    )
    sortable_stop = F.struct(
        F.col("scheduled_time").isNull().alias("untimed"),
        "scheduled_time",
        F.col("row_type").isNull().alias("untyped"),
        "row_type",
        STOP_ID,
        stop_struct.alias("element"),
    )
    runs = (
        standard_df.where(all_not_null(*RUN_KEY))
        .groupBy(*RUN_KEY)
        .agg(
            F.max("message_timestamp").alias("message_timestamp"),
            F.max_by(train_struct, F.struct("message_timestamp", STOP_ID)).alias(
                "train"
            ),
            F.sort_array(F.collect_list(sortable_stop))["element"].alias("timetable"),
        )
    )
    message = F.col("train").withField(TIMETABLE_FIELD, F.col("timetable"))
    return runs.select(
        *RUN_KEY,
        "message_timestamp",
        F.to_json(message, FEED_FORMATS).alias("json_value"),
    )
