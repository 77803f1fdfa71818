"""The three zones that the jobs maintain.

* landing: all raw, unparsed messages, from which everything else can be rebuilt;
* quality: one data quality report per run;
* standard: the latest known state of each arrival and departure.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from railhouse.functions.keys import verified_key_date
from railhouse.functions.times import DateRange
from railhouse.schemas import (
    KEY_DAY,
    LANDING_SCHEMA,
    MERGE_METADATA_SCHEMA,
    QUALITY_SCHEMA,
    STOP_ID,
    STORED_STANDARD_SCHEMA,
)
from railhouse.sources.daily import DailyTable
from railhouse.sources.delta import DeltaDailyTable, DeltaKeyedTable
from railhouse.sources.files import Location
from railhouse.sources.keyed import UNDATED, KeyedTable
from railhouse.sources.tables import DAY, WRITE

AppendZone = DailyTable | DeltaDailyTable
KeyedZone = KeyedTable | DeltaKeyedTable

# The timestamp column that determines a row's age in each zone.
ZONE_TIME_COLUMNS = {
    "landing": "message_timestamp",
    "quality": "data_quality_generation_time",
    "standard": "message_timestamp",
}

# A default-sized row group holds gigabytes of JSON, which a single task would have to parse.
_LANDING_ROW_GROUP_BYTES = 2 * 2**20


def daily_table(
    spark: SparkSession,
    path: str,
    schema: StructType,
    time_column: str,
    delta: bool = False,
    row_group_bytes: int | None = None,
) -> AppendZone:
    if delta:
        return DeltaDailyTable(spark, path, schema, time_column)
    return DailyTable(spark, path, schema, time_column, row_group_bytes)


def landing_table(spark: SparkSession, path: str, delta: bool = False) -> AppendZone:
    return daily_table(
        spark,
        path,
        LANDING_SCHEMA,
        ZONE_TIME_COLUMNS["landing"],
        delta,
        _LANDING_ROW_GROUP_BYTES,
    )


def quality_table(spark: SparkSession, path: str, delta: bool = False) -> AppendZone:
    return daily_table(spark, path, QUALITY_SCHEMA, ZONE_TIME_COLUMNS["quality"], delta)


def standard_table(spark: SparkSession, path: str, delta: bool = False) -> KeyedZone:
    """Return the standard zone table, partitioned by the date in each row's key.

    The feed reports current trains, so merges do not rewrite historical partitions. Two kinds of
    rows are undated: those whose key has no date (these keys recur, so the rows do not accumulate)
    and externally written rows whose key date cannot be recovered.
    """
    day = F.coalesce(KEY_DAY, verified_key_date())
    table_cls = DeltaKeyedTable if delta else KeyedTable
    return table_cls(
        spark, path, STORED_STANDARD_SCHEMA, [STOP_ID], day, MERGE_METADATA_SCHEMA.names
    )


@dataclass(frozen=True)
class Zones:
    landing: AppendZone
    quality: AppendZone
    standard: KeyedZone

    def read_days(self, date_range: DateRange) -> dict[str, DataFrame]:
        """Return each zone's rows in a date range, using partition pruning.

        Messages and reports are filtered by timestamp, and stops by scheduled date.
        """
        day = F.col(DAY)
        partition_filter = date_range.holds_day(day) | (day == UNDATED)
        row_filter = (day != UNDATED) | date_range.holds_time("scheduled_time")
        stops_df = self.standard.read_stored().where(partition_filter & row_filter)
        return {
            "landing": self.landing.read_days(date_range).drop(WRITE),
            "quality": self.quality.read_days(date_range).drop(WRITE),
            "standard": stops_df.drop(DAY, *MERGE_METADATA_SCHEMA.names),
        }


@dataclass(frozen=True)
class ZonePaths:
    """Zone locations and their storage format (Delta or Parquet)."""

    landing: str
    quality: str
    standard: str
    delta: bool = False

    @classmethod
    def under(cls, root: str, delta: bool = False) -> ZonePaths:
        """Build zone paths under ``root`` in the layout that the named queries expect."""
        suffix = "delta" if delta else "parquet"
        return cls(
            *(f"{root}/{zone}_zone.{suffix}" for zone in ZONE_TIME_COLUMNS), delta
        )

    @classmethod
    def found_under(cls, spark: SparkSession, root: str) -> ZonePaths:
        """Build zone paths under ``root``, detecting the format and defaulting to Parquet."""
        return cls.under(
            root, Location(spark, root).last_name("*_zone.delta") is not None
        )

    def open(self, spark: SparkSession) -> Zones:
        return Zones(
            landing_table(spark, self.landing, self.delta),
            quality_table(spark, self.quality, self.delta),
            standard_table(spark, self.standard, self.delta),
        )
