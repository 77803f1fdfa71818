"""Ad hoc SQL queries over the stored zones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from railhouse.functions.times import DateRange
from railhouse.sources.tables import MissingTableError
from railhouse.sources.zones import ZONE_TIME_COLUMNS, ZonePaths


def run_sql(
    spark: SparkSession,
    zone_paths: ZonePaths,
    statement: str,
    period: DateRange = DateRange(),
) -> DataFrame:
    """Run a Spark SQL statement against the ``landing``, ``quality`` and ``standard`` views.

    The views are filtered to ``period``, and only the matching date partitions are read. They
    exist only during this call, and the session must not already have views with these names.
    """
    zones, created_views = zone_paths.open(spark), []
    if not any(getattr(zones, name).exists() for name in ZONE_TIME_COLUMNS):
        raise MissingTableError(f"No zone at {zone_paths.landing} or beside it")
    try:
        for name, df in zones.read_days(period).items():
            df.createTempView(name)
            created_views.append(name)
        return spark.sql(statement)
    finally:
        for name in created_views:
            spark.catalog.dropTempView(name)
