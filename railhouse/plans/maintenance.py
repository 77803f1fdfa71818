"""Maintenance jobs that repair and compact the zones and build derived tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railhouse.functions.logic import all_not_null
from railhouse.functions.times import to_utc_date
from railhouse.operators.columns import conform_to_schema
from railhouse.operators.copies import (
    count_duplicates,
    find_unlanded_messages,
    rank_distinct,
)
from railhouse.operators.history import build_state_history
from railhouse.operators.messages import decode_messages, stop_rows
from railhouse.operators.skew import lookup_join
from railhouse.operators.standardize import standard_rows
from railhouse.quality.report import failed_checks
from railhouse.schemas import (
    KEY_DAY,
    RUN_KEY,
    STOP_ID,
    STOP_ROWS_SCHEMA,
    STORED_STANDARD_SCHEMA,
)
from railhouse.scratch import cached, checkpoint
from railhouse.sources.files import Location
from railhouse.sources.keyed import KeyedTable
from railhouse.sources.log import open_log
from railhouse.sources.tables import AppendTable, WriteId
from railhouse.sources.zones import ZonePaths


def land_missing(spark: SparkSession, log: str, zone_paths: ZonePaths) -> DataFrame:
    """Ingest the log messages missing from the landing zone and return them."""
    landing = zone_paths.open(spark).landing
    write_id = WriteId()
    messages = decode_messages(open_log(spark, log).read())
    landing.append(find_unlanded_messages(messages, landing.read_or_empty()), write_id)
    return landing.read_write(write_id)


def compact_landing(
    spark: SparkSession, zone_paths: ZonePaths, target_path: str
) -> DataFrame:
    """Write a deduplicated copy of the landing zone, partitioned by day, and return it.

    The target must not exist and becomes visible only once complete. The source is not modified.
    """
    target = Location(spark, target_path)
    deduplicated = count_duplicates(zone_paths.open(spark).landing.read())
    with target.staged() as staging_dir:
        rebalanced = deduplicated.hint("rebalance", "message_day")
        rebalanced.write.partitionBy("message_day").parquet(staging_dir.path)
    return (
        spark.read.schema(deduplicated.schema)
        .parquet(target.path)
        .select(*deduplicated.columns)
    )


def standardize_landed_messages(messages: DataFrame) -> DataFrame:
    """Convert landing zone messages to standard zone rows.

    Not every message has a log position, so timestamp ties go to the payload that sorts last.
    """
    latest = standard_rows(
        stop_rows(rank_distinct(messages)), order=["message_rank", "row_index"]
    )
    return conform_to_schema(latest, STORED_STANDARD_SCHEMA)


def rebuild_standard(spark: SparkSession, zone_paths: ZonePaths) -> None:
    """Rebuild the standard zone from the landing zone, dropping older stops not present there."""
    zones = zone_paths.open(spark)
    zones.standard.replace(standardize_landed_messages(zones.landing.read()), WriteId())


def find_withdrawn_rows(standard_df: DataFrame) -> DataFrame:
    """Return rows older than ``current_message``, their run's latest message listing any station."""
    latest_per_run = (
        standard_df.where(all_not_null(*RUN_KEY, "station_short_code"))
        .groupBy(*RUN_KEY)
        .agg(F.max("message_timestamp").alias("current_message"))
    )
    joined = lookup_join(
        standard_df.where(all_not_null(*RUN_KEY)), latest_per_run, RUN_KEY
    )
    return joined.where(F.col("message_timestamp") < F.col("current_message"))


def purge_withdrawn(spark: SparkSession, zone_paths: ZonePaths) -> DataFrame:
    """Delete and return the stops withdrawn from rescheduled or shortened train runs."""
    standard = zone_paths.open(spark).standard
    detail_columns = (
        *RUN_KEY,
        "station_short_code",
        "row_type",
        "scheduled_time",
        "message_timestamp",
    )
    stale_rows = find_withdrawn_rows(standard.read_stored())
    withdrawn = checkpoint(
        stale_rows.select(STOP_ID, *detail_columns, "current_message", KEY_DAY)
    )
    standard.delete(withdrawn, WriteId())
    return withdrawn.drop(KEY_DAY)


def standardize_with_quarantine(
    spark: SparkSession,
    log: str,
    zone_paths: ZonePaths,
    quarantine_path: str,
    run_id: WriteId | None = None,
) -> DataFrame:
    """Upsert the stop rows that pass the quality checks and quarantine the rest.

    Returns the rows quarantined by this run, with all their fields and the failure ``reasons``.
    """
    run_id = run_id or WriteId()
    stops = stop_rows(decode_messages(open_log(spark, log).read()))
    reasons = failed_checks().alias("reasons")
    with cached(stops.select(*STOP_ROWS_SCHEMA.names, reasons)) as checked_stops:
        quarantine = AppendTable(spark, quarantine_path, checked_stops.schema)
        quarantine.append(checked_stops.where(F.col("reasons") != ""), run_id)
        valid_stops = standard_rows(checked_stops.where(F.col("reasons") == ""))
        zone_paths.open(spark).standard.merge(valid_stops, run_id)
    return quarantine.read_write(run_id)


def build_stop_history(spark: SparkSession, log: str, history_path: str) -> DataFrame:
    """Overwrite the history table with the state history of every stop in the log and return it."""
    stop_states = build_state_history(decode_messages(open_log(spark, log).read()))
    history = KeyedTable(
        spark,
        history_path,
        stop_states.schema,
        [STOP_ID, "change_number"],
        to_utc_date("valid_from"),
    )
    history.replace(stop_states, WriteId())
    return history.read()
