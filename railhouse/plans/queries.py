"""Named queries that run a batch job on scratch zones and return its stored output."""

from __future__ import annotations

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from railhouse.functions.times import DateRange, to_utc_date
from railhouse.operators.merge import is_newer
from railhouse.operators.messages import stop_count
from railhouse.operators.responses import (
    validate_responses,
    describe_published,
    with_train_fields,
)
from railhouse.operators.skew import spread
from railhouse.plans import (
    analyst,
    batch,
    incremental,
    maintenance,
    publish,
    retention,
    star,
    timetable,
)
from railhouse.quality.report import report_to_counts
from railhouse.schemas import (
    LOG_SCHEMA,
    PUBLISHED_LOG_SCHEMA,
    RUN_KEY,
    STANDARD_SCHEMA,
    STOP_ID,
    TIMETABLE_COLUMN,
)
from railhouse.scratch import create_scratch_folder
from railhouse.sources.log import ParquetLog
from railhouse.sources.snapshot import Snapshot
from railhouse.sources.tables import WriteId
from railhouse.sources.zones import ZONE_TIME_COLUMNS, Zones

# The earliest date retained in each zone.
RETENTION_CUTOFFS = {
    "landing": date(2024, 3, 31),
    "quality": date(2024, 3, 18),
    "standard": date(2024, 3, 18),
}

LAST_WEEK = DateRange(date(2024, 3, 25), date(2024, 3, 31))
DAILY_OVERVIEW_SQL = """
    SELECT day, count(message) AS messages, count(stop) AS stops,
           count_if(delay > 5) AS late_stops, count(records) AS reports
    FROM (
        SELECT date(message_timestamp) AS day, 1 AS message, NULL AS stop, NULL AS delay,
               NULL AS records
        FROM landing
        UNION ALL
        SELECT date(scheduled_time), NULL, 1, nvl2(actual_time, difference_in_minutes, NULL), NULL
        FROM standard
        UNION ALL
        SELECT date(data_quality_generation_time), NULL, NULL, NULL, total_train_travel_records
        FROM quality
    )
    GROUP BY day
"""


def _scratch_path(spark: SparkSession, name: str) -> str:
    return (create_scratch_folder(spark) / name).path


def response_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation outcome and message count for each feed response."""
    validated_responses = validate_responses(
        spread(Snapshot(spark, data_dir).responses())
    )
    return validated_responses.withColumn(
        "messages", F.zeroifnull(F.array_size("elements"))
    ).drop("elements")


def publish_feed_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the fetched responses to a new log and summarize each message."""
    log_path = _scratch_path(spark, "log")
    publish.publish_responses(spark, Snapshot(spark, data_dir).responses_path, log_path)
    return describe_published(ParquetLog(spark, log_path, PUBLISHED_LOG_SCHEMA).read())


def republish_standard_trains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each train run in the standard zone to a new log and summarize each message."""
    log_path = _scratch_path(spark, "log")
    publish.republish_standard(spark, Snapshot(spark, data_dir).zone_paths, log_path)
    records = ParquetLog(
        spark,
        log_path,
        StructType([*LOG_SCHEMA, *(STANDARD_SCHEMA[name] for name in RUN_KEY)]),
    ).read()
    stations = F.col(TIMETABLE_COLUMN)["station_short_code"]
    return with_train_fields(records, ["train_version", "station_short_code"]).select(
        *RUN_KEY,
        "json_value",
        "train_version",
        stop_count(),
        F.element_at(stations, 1).alias("first_station"),
        F.element_at(stations, -1).alias("last_station"),
    )


def batch_first_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the main batch job against empty zones and return the standard zone."""
    snapshot = Snapshot(spark, data_dir)
    paths = snapshot.working_zones()
    batch.run_batch(spark, snapshot.log_path, paths)
    return paths.open(spark).standard.read()


def batch_merge_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the main batch job against previously populated zones and return the standard zone."""
    snapshot = Snapshot(spark, data_dir)
    paths = snapshot.working_zones("landing", "quality", "standard")
    batch.run_batch(spark, snapshot.log_path, paths)
    return paths.open(spark).standard.read()


def _zone_sizes(zones: Zones) -> DataFrame:
    max_timestamp = F.max("message_timestamp")
    null_timestamp = F.lit(None).cast("timestamp_ntz")
    sizes = [
        zone.read().agg(
            F.lit(name).alias("zone_name"),
            F.count("*").alias("rows"),
            timestamp.alias("newest_message"),
        )
        for name, zone, timestamp in (
            ("landing", zones.landing, max_timestamp),
            ("quality", zones.quality, null_timestamp),
            ("standard", zones.standard, max_timestamp),
        )
    ]
    return reduce(DataFrame.unionByName, sizes)


def batch_restart_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop a run before its merge, resume it, and return each zone's row count before and after."""
    snapshot = Snapshot(spark, data_dir)
    run_id = WriteId()
    paths = snapshot.working_zones("landing", "quality", "standard")
    before = _zone_sizes(paths.open(spark)).select(
        "zone_name", F.col("rows").alias("rows_before")
    )
    batch.run_batch(spark, snapshot.log_path, paths, run_id, stop_before_merge=True)
    batch.run_batch(spark, snapshot.log_path, paths, run_id)
    after = _zone_sizes(paths.open(spark)).withColumnRenamed("rows", "rows_after")
    return before.join(after, "zone_name")


def feed_to_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the fetched responses into empty zones via a log and return the standard zone."""
    snapshot = Snapshot(spark, data_dir)
    paths = snapshot.working_zones()
    publish.ingest_responses(
        spark, snapshot.responses_path, _scratch_path(spark, "log"), paths
    )
    return paths.open(spark).standard.read()


def land_raw_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the entire log to the landing zone and return the zone."""
    snapshot = Snapshot(spark, data_dir)
    landing = snapshot.working_zones("landing").open(spark).landing
    landing.append(snapshot.messages(), WriteId())
    return landing.read()


def append_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append a quality report for the log; return its counts and the number of stored reports."""
    snapshot = Snapshot(spark, data_dir)
    write_id = WriteId()
    quality = snapshot.working_zones("quality").open(spark).quality
    batch.report_quality(snapshot.messages(), quality, write_id)
    report_count = F.lit(quality.read().count()).cast("bigint")
    return report_to_counts(quality.read_write(write_id)).withColumn(
        "reports_stored", report_count
    )


def upsert_standard_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the log's latest stop rows and return the merge action for each ID."""
    snapshot = Snapshot(spark, data_dir)
    standard = snapshot.working_zones("standard").open(spark).standard
    return batch.merge_with_actions(snapshot.messages(), standard, WriteId())


def upsert_only_if_newer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the log without overwriting newer rows and return the standard zone."""
    snapshot = Snapshot(spark, data_dir)
    standard = snapshot.working_zones("standard").open(spark).standard
    batch.merge_latest(snapshot.messages(), standard, WriteId(), is_newer())
    return standard.read()


def incremental_daily_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the log in one incremental run per arrival date and return per-run statistics."""
    snapshot = Snapshot(spark, data_dir)
    progress_path = _scratch_path(spark, "progress")
    paths = snapshot.working_zones("standard")
    return incremental.run_daily_backfill(
        spark, snapshot.log_path, paths, progress_path
    )


def quarantine_bad_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a standard zone from the valid stop rows and return the quarantined rows."""
    snapshot = Snapshot(spark, data_dir)
    paths = snapshot.working_zones()
    quarantine_path = _scratch_path(spark, "quarantine")
    rejected = maintenance.standardize_with_quarantine(
        spark, snapshot.log_path, paths, quarantine_path
    )
    return rejected.select(
        "msg_partition",
        "msg_offset",
        "row_index",
        "message_timestamp",
        "train_number",
        "reasons",
    )


def rebuild_standard_from_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the standard zone using only the landing zone and return it."""
    paths = Snapshot(spark, data_dir).working_zones("landing")
    maintenance.rebuild_standard(spark, paths)
    return paths.open(spark).standard.read()


def compact_landing_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a deduplicated copy of the landing zone, partitioned by day, and return it."""
    paths = Snapshot(spark, data_dir).zone_paths
    return maintenance.compact_landing(spark, paths, _scratch_path(spark, "landing"))


def land_new_messages_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the log messages missing from the landing zone and return them."""
    snapshot = Snapshot(spark, data_dir)
    return maintenance.land_missing(
        spark, snapshot.log_path, snapshot.working_zones("landing")
    )


def purge_withdrawn_stops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete and return the standard zone stops that newer timetables no longer include."""
    return maintenance.purge_withdrawn(
        spark, Snapshot(spark, data_dir).working_zones("standard")
    )


def stop_change_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and return a history table of every stop's states and their validity periods."""
    log_path = Snapshot(spark, data_dir).log_path
    return maintenance.build_stop_history(
        spark, log_path, _scratch_path(spark, "history")
    )


def maintain_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover failed merges, archive expired rows, and return row counts by zone and day."""
    snapshot = Snapshot(spark, data_dir)
    paths = snapshot.working_zones(*ZONE_TIME_COLUMNS)
    archive_paths = snapshot.working_zones()
    zones = paths.open(spark)
    initial_dfs = {name: getattr(zones, name).read() for name in ZONE_TIME_COLUMNS}
    retention.maintain(spark, paths, archive_paths, RETENTION_CUTOFFS)

    labeled_dfs = []
    for name, time_column in ZONE_TIME_COLUMNS.items():
        retained = getattr(zones, name).read()
        archived = retention.archive_table(spark, archive_paths, name).read_or_empty()
        dfs_by_state = {
            "before": initial_dfs[name],
            "kept": retained,
            "archived": archived,
        }
        if name == "standard":
            stored = retained.select(STOP_ID, time_column).union(
                archived.select(STOP_ID, time_column)
            )
            initial_df = initial_dfs[name].hint("merge")
            dfs_by_state["recovered"] = stored.join(
                initial_df, [STOP_ID, time_column], "left_anti"
            )
        labeled_dfs += [
            df.select(F.lit(name), to_utc_date(time_column), F.lit(s))
            for s, df in dfs_by_state.items()
        ]
    counts = (
        F.count_if(F.col("state") == state).alias(f"rows_{state}")
        for state in ("before", "kept", "archived", "recovered")
    )
    combined = reduce(DataFrame.union, labeled_dfs).toDF(
        "zone_name", "zone_day", "state"
    )
    return combined.groupBy("zone_name", "zone_day").agg(*counts)


def query_stored_zones(
    spark: SparkSession,
    data_dir: str,
    statement: str = DAILY_OVERVIEW_SQL,
    period: DateRange = LAST_WEEK,
) -> DataFrame:
    """Run SQL over a date range of the three zones; defaults to an overview of their last week."""
    return analyst.run_sql(
        spark, Snapshot(spark, data_dir).zone_paths, statement, period
    )


def build_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the standard zone as a star schema and return the facts joined to their dimensions."""
    path = _scratch_path(spark, "star")
    star.write_star(Snapshot(spark, data_dir).standard(), path)
    return star.read_star(spark, path)


def export_passenger_timetable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export train runs as trips, stop times and a calendar, and return each trip's stops."""
    path = _scratch_path(spark, "timetable")
    timetable.write_timetable(Snapshot(spark, data_dir).standard(), path)
    return timetable.read_timetable(spark, path)
