"""Retention job: recover failed merges, then move expired rows from the zones to archives.

Rows are deleted from a zone only after they are archived, and rows already in the archive are
skipped. The job is therefore idempotent and can be rerun after a failure at any point.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from railhouse.functions.times import DateRange, to_utc_date
from railhouse.operators.merge import is_newer
from railhouse.operators.skew import lookup_join, measured
from railhouse.plans.maintenance import standardize_landed_messages
from railhouse.schemas import (
    MESSAGES_SCHEMA,
    QUALITY_SCHEMA,
    STOP_ID,
    STORED_STANDARD_SCHEMA,
)
from railhouse.sources.tables import DAY, WRITE, WriteId
from railhouse.sources.zones import (
    ZONE_TIME_COLUMNS,
    AppendZone,
    KeyedZone,
    ZonePaths,
    daily_table,
)

# Messages and reports can have duplicates, so archives distinguish them by original write ID.
_ZONE_WRITE = "zone_write"

_APPEND_ZONE_SCHEMAS = {"landing": MESSAGES_SCHEMA, "quality": QUALITY_SCHEMA}


def archive_table(
    spark: SparkSession, archive_paths: ZonePaths, zone_name: str
) -> AppendZone:
    """Return a zone's archive table, which includes all of the zone's stored columns."""
    schema = STORED_STANDARD_SCHEMA
    if zone_name in _APPEND_ZONE_SCHEMAS:
        schema = StructType([*_APPEND_ZONE_SCHEMAS[zone_name]]).add(
            _ZONE_WRITE, "string"
        )
    path = getattr(archive_paths, zone_name)
    return daily_table(
        spark, path, schema, ZONE_TIME_COLUMNS[zone_name], archive_paths.delta
    )


def _archive(
    df: DataFrame, archive: AppendZone, period: DateRange, join_keys: list[str]
) -> None:
    """Append a period's rows to the archive, skipping any written by an earlier attempt."""
    day = to_utc_date(archive.time)
    archived_keys = (
        archive.read_days(period).withColumn(DAY, day).select(*join_keys).distinct()
    )
    unarchived = lookup_join(
        df.withColumn(DAY, day), measured(archived_keys), join_keys, "left_anti"
    )
    archive.append(unarchived.select(*archive.schema.names), WriteId())


def _archive_append_zone(
    zone: AppendZone, archive: AppendZone, schema: StructType, cutoff: date
) -> None:
    expired_rows = zone.read_days(DateRange.before(cutoff), schema).withColumnRenamed(
        WRITE, _ZONE_WRITE
    )
    min_date_by_write = dict(
        expired_rows.groupBy(_ZONE_WRITE).agg(F.min(to_utc_date(zone.time))).collect()
    )
    if min_date_by_write:
        period = DateRange.before(cutoff).since(min(min_date_by_write.values()))
        _archive(expired_rows, archive, period, [_ZONE_WRITE, DAY])
        zone.expire(cutoff, min_date_by_write.keys())


def _archive_standard_zone(zone: KeyedZone, archive: AppendZone, cutoff: date) -> None:
    expired_period = DateRange.before(cutoff)
    with zone.taking_out(
        expired_period.holds_time(archive.time), WriteId()
    ) as expired_rows:
        if min_date := expired_rows.agg(F.min(to_utc_date(archive.time))).first()[0]:
            _archive(
                expired_rows,
                archive,
                expired_period.since(min_date),
                [STOP_ID, archive.time],
            )


def maintain(
    spark: SparkSession,
    zone_paths: ZonePaths,
    archive_paths: ZonePaths,
    cutoffs: Mapping[str, date],
) -> None:
    """Upsert missing or newer stops from the landing zone, then archive expired rows.

    ``cutoffs`` maps each zone name to the earliest date to retain, based on a row's message or
    report timestamp. Zones without a cutoff retain all rows.
    """
    zones = zone_paths.open(spark)
    zones.standard.merge(
        standardize_landed_messages(zones.landing.read()), WriteId(), is_newer()
    )
    for name, cutoff in cutoffs.items():
        archive = archive_table(spark, archive_paths, name)
        if name in _APPEND_ZONE_SCHEMAS:
            _archive_append_zone(
                getattr(zones, name), archive, _APPEND_ZONE_SCHEMAS[name], cutoff
            )
        else:
            _archive_standard_zone(zones.standard, archive, cutoff)
