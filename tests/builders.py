"""Builders for small test trains, messages and tables. All data is synthetic."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping
from datetime import date, datetime, timedelta
from pathlib import Path
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from railhouse import schemas
from railhouse.layout import nullable_struct

Fields = Mapping[str, Any]

DAY = date(2024, 4, 2)


def timestamp_at(minutes: float, day: date = DAY) -> datetime:
    """Return the timestamp ``minutes`` after midnight on ``day``."""
    return datetime(day.year, day.month, day.day) + timedelta(minutes=minutes)


def format_feed_time(timestamp: datetime) -> str:
    return timestamp.isoformat(timespec="milliseconds") + "Z"


def stop(
    station: str = "AAA", minute: float = 300, kind: str = "DEPARTURE", **more: Any
) -> dict:
    fields = {
        "stationShortCode": station,
        "type": kind,
        "scheduledTime": format_feed_time(timestamp_at(minute)),
    }
    return fields | more


def train(number: int = 1, *stops: Fields | None, **more: Any) -> dict:
    fields = {"trainNumber": number, "departureDate": DAY.isoformat(), "version": 1}
    return fields | {"timeTableRows": list(stops or [stop()])} | more


def as_text(value: Fields | str | None) -> str | None:
    return (
        json.dumps(value, ensure_ascii=False) if isinstance(value, Mapping) else value
    )


def log_record(
    offset: int,
    value: Fields | str | bytes | None,
    minute: float = 0,
    partition: int = 0,
) -> dict:
    if not isinstance(value, bytes | None):
        value = as_text(value).encode()
    return {
        "msg_offset": offset,
        "msg_partition": partition,
        "topic": "trains",
        "msg_value": value,
        "message_timestamp": timestamp_at(minute),
        "timestamp_type": 0,
    }


def stored_row(
    number: int, station: str, kind: str, minute: float, **more: Any
) -> dict:
    """Build a standard zone row for a passenger stop."""
    day = more.get("departure_date") or DAY
    return {
        "train_travel_id": f"{number}-{day}-{station}-{kind}-{minute}",
        "train_number": number,
        "departure_date": day,
        "message_timestamp": timestamp_at(2000, day),
        "station_short_code": station,
        "row_type": kind,
        "train_stopping": True,
        "commercial_stop": True,
        "scheduled_time": timestamp_at(minute, day),
    } | more


def _to_arrow_table(rows: Iterable[Fields], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def make_df(
    spark: SparkSession, rows: Iterable[Fields], schema: StructType
) -> DataFrame:
    """Create a DataFrame from rows, filling missing fields with null."""
    return spark.createDataFrame(_to_arrow_table(rows, schema), schema)


def messages(spark: SparkSession, *values: Fields | str | None) -> DataFrame:
    """Build decoded log messages with timestamps one minute apart."""
    rows = (
        log_record(i, None, i) | {"json_value": as_text(value)}
        for i, value in enumerate(values)
    )
    return make_df(spark, rows, schemas.MESSAGES_SCHEMA)


def write_table(path: Path, rows: Iterable[Fields], schema: StructType) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(rows, schema), path)
    return str(path)


def append_to_log(log_dir: Path, *records: Fields) -> str:
    """Write the records to a new Parquet file in the log directory."""
    write_table(
        log_dir / f"{len(list(log_dir.glob('*'))):03d}.parquet",
        records,
        schemas.LOG_SCHEMA,
    )
    return str(log_dir)


def write_snapshot(data_dir: Path, **tables: Iterable[Fields]) -> str:
    """Write all five snapshot tables, leaving any that are not provided empty."""
    table_schemas = {
        "api_responses": schemas.RESPONSES_SCHEMA,
        "train_messages": schemas.LOG_SCHEMA,
        "landing_zone": schemas.LANDING_SCHEMA,
        "standard_zone": schemas.STANDARD_SCHEMA,
        "quality_zone": schemas.QUALITY_SCHEMA,
    }
    for name, schema in table_schemas.items():
        write_table(data_dir / f"{name}.parquet", tables.get(name, []), schema)
    return str(data_dir)


def evaluate(
    spark: SparkSession, expression: Column, texts: Iterable[str | None]
) -> list:
    """Evaluate an expression on the ``text`` column, returning one result per input in order."""
    df = make_df(
        spark, ({"text": text} for text in texts), nullable_struct(text=schemas.TEXT)
    )
    return df.select(expression).toArrow().column(0).to_pylist()


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted with nulls first."""
    rows = map(tuple, (df.select(*columns) if columns else df).collect())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])
