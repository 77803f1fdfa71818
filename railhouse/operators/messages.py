"""Decode, parse and flatten log records into stop rows.

A *stop row* is one element of a train's timetable together with the train-level fields.
"""

from __future__ import annotations

from collections.abc import Collection
from functools import lru_cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railhouse.functions.json_text import parse_object
from railhouse.functions.logic import all_not_null
from railhouse.layout import MessageLayout
from railhouse.operators.skew import spread
from railhouse.schemas import (
    LOG_POSITION,
    MESSAGE_ORDER,
    RUN_KEY,
    TIMETABLE_COLUMN,
    TRAIN_MESSAGE_LAYOUT,
)


def message_text() -> Column:
    """Decode a log record's value as UTF-8. Invalid bytes become replacement characters."""
    return F.make_valid_utf8(F.col("msg_value").cast("string"))


def decode_messages(records: DataFrame) -> DataFrame:
    """Decode each log record into its position, ``message_timestamp`` and ``json_value``."""
    return spread(records).select(
        *LOG_POSITION, "message_timestamp", message_text().alias("json_value")
    )


@lru_cache(maxsize=64)
def _build_parser(layout: MessageLayout) -> Column:
    """Build the parser expression. Cached because this is slower than parsing a small batch."""
    return parse_object(F.col("json_value"), layout.json_schema, layout.column_schema)


def parse_messages(
    messages: DataFrame,
    fields: Collection[str] | None = None,
    layout: MessageLayout = TRAIN_MESSAGE_LAYOUT,
) -> DataFrame:
    """Replace ``json_value`` with its parsed fields, which are all null for a malformed message.

    Pass only the required ``fields``: Spark does not prune columns inside the parser.
    """
    if fields is not None:
        layout = layout.only(fields)
    passthrough_cols = [name for name in messages.columns if name != "json_value"]
    # The generator stops Spark from inlining the parser into each filter on a parsed field.
    parsed_df = messages.select(
        *passthrough_cols, F.inline(F.array(_build_parser(layout)))
    )
    return parsed_df.select(*passthrough_cols, *layout.column_schema.names)


def stop_rows(
    messages: DataFrame,
    fields: Collection[str] | None = None,
    layout: MessageLayout = TRAIN_MESSAGE_LAYOUT,
) -> DataFrame:
    """Explode messages into one row per timetable element, with a zero-based ``row_index``.

    A message that is malformed or has no elements produces one row with null element fields.
    """
    if fields is not None:
        layout = layout.only({*fields, layout.array_column})
    parsed_df = parse_messages(messages, layout=layout)
    parent_cols = [name for name in parsed_df.columns if name != layout.array_column]
    elements = F.posexplode_outer(layout.array_column).alias("row_index", "_element")
    row_index = F.coalesce("row_index", F.lit(0)).alias("row_index")
    return parsed_df.select(*parent_cols, elements).select(
        *parent_cols, row_index, "_element.*"
    )


def stop_count() -> Column:
    """Return the length of a parsed message's timetable, or null if it has none."""
    return F.array_size(TIMETABLE_COLUMN).alias("stop_count")


def latest_message_per_run(messages: DataFrame) -> DataFrame:
    """Return each run's last message in log order, regardless of version, and its message count."""
    state_cols = ("train_version", "running_currently", "train_cancelled")
    trains = parse_messages(messages, [*RUN_KEY, *state_cols, TIMETABLE_COLUMN]).where(
        all_not_null(*RUN_KEY)
    )
    summary = F.struct(*LOG_POSITION, "message_timestamp", *state_cols, stop_count())
    runs = (
        trains.select(
            *RUN_KEY, summary.alias("latest"), F.struct(*MESSAGE_ORDER).alias("place")
        )
        .groupBy(*RUN_KEY)
        .agg(
            F.max_by("latest", "place").alias("latest"),
            F.count("*").alias("message_count"),
        )
    )
    return runs.select(*RUN_KEY, "latest.*", "message_count")
