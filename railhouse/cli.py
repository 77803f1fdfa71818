"""Command-line interface with one subcommand per job."""

from __future__ import annotations

import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from railhouse.catalog import discover_queries
from railhouse.functions.times import DateRange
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
from railhouse.session import build_session
from railhouse.sources.files import Location
from railhouse.sources.tables import MissingTableError, WriteId
from railhouse.sources.zones import ZONE_TIME_COLUMNS, ZonePaths
from railhouse.streaming import hourly, ingest, lateness, sessions, trains
from railhouse.streaming.stream import Stream

logger = logging.getLogger(__name__)

Command = Callable[[SparkSession, Namespace], None]

STREAM_JOBS = {
    "publish": ingest.start_publishing,
    "land": ingest.start_landing,
    "flatten": ingest.start_flattening,
    "drop-recent-copies": ingest.start_dropping_recent_copies,
    "late-messages": lateness.start_late_messages,
    "hourly-quality": hourly.start_hourly_quality,
    "station-delays": hourly.start_station_delays,
    "positions": trains.start_positions,
    "alerts": trains.start_alerts,
    "track-changes": trains.start_track_changes,
    "sessions": sessions.start_sessions,
}

_LOCATION_HELP = {
    "responses": "Parquet folder of fetched responses",
    "log": "Parquet folder, or kafka://host:port/topic[?partitions=N]",
    "zones": "folder that holds the landing, quality and standard zones",
    "source": "the log; for the publish job, the responses",
    "archives": "folder that holds an archive for each zone",
    "target": "where the result goes",
    "checkpoint": "folder in which the job keeps its progress",
    "data": "folder that holds the zones and, if the query needs them, the log and the responses",
}


def _resolve_zone_paths(spark: SparkSession, options: Namespace) -> ZonePaths:
    if options.delta:
        return ZonePaths.under(options.zones, delta=True)
    return ZonePaths.found_under(spark, options.zones)


def _build_stream(spark: SparkSession, source: str, options: Namespace) -> Stream:
    trigger_args = options.interval, options.until_caught_up, options.batch_limit
    return Stream(spark, source, options.checkpoint, *trigger_args)


def _publish(spark: SparkSession, options: Namespace) -> None:
    """Publish fetched responses as log messages."""
    publish.publish_responses(spark, options.responses, options.log, options.run_id)


def _run(spark: SparkSession, options: Namespace) -> None:
    """Ingest the full log, report on data quality and merge into the standard zone."""
    batch.run_batch(
        spark,
        options.log,
        _resolve_zone_paths(spark, options),
        options.run_id,
        only_if_newer=options.only_if_newer,
        stop_before_merge=options.stop_before_merge,
    )


def _catch_up(spark: SparkSession, options: Namespace) -> None:
    """Incrementally ingest, quality-check and merge the messages since the last checkpoint."""
    zones = _resolve_zone_paths(spark, options)
    incremental.run_incremental(
        spark,
        options.log,
        zones,
        options.checkpoint,
        only_if_newer=options.only_if_newer,
    )


def _follow(spark: SparkSession, options: Namespace) -> None:
    """Continuously ingest, quality-check and merge the log."""
    stream = _build_stream(spark, options.log, options)
    ingest.start_zones_stream(
        stream, _resolve_zone_paths(spark, options)
    ).awaitTermination()


def _stream_job(spark: SparkSession, options: Namespace) -> None:
    """Run a streaming job that writes to a log or table."""
    start_job = STREAM_JOBS[options.job]
    start_job(
        _build_stream(spark, options.source, options), options.target
    ).awaitTermination()


def _drop_copies(spark: SparkSession, options: Namespace) -> None:
    """Continuously deduplicate messages into another log."""
    stream = _build_stream(spark, options.log, options)
    ingest.start_dropping_copies(
        stream, options.target, options.forget_after
    ).awaitTermination()


def _quarantine(spark: SparkSession, options: Namespace) -> None:
    """Merge the stop rows that pass the quality checks and quarantine the rest."""
    maintenance.standardize_with_quarantine(
        spark,
        options.log,
        _resolve_zone_paths(spark, options),
        options.target,
        options.run_id,
    )


def _land_missing(spark: SparkSession, options: Namespace) -> None:
    """Backfill log messages that are missing from the landing zone."""
    maintenance.land_missing(spark, options.log, _resolve_zone_paths(spark, options))


def _compact(spark: SparkSession, options: Namespace) -> None:
    """Compact the landing zone to a new location, deduplicated and partitioned by day."""
    maintenance.compact_landing(
        spark, _resolve_zone_paths(spark, options), options.target
    )


def _rebuild(spark: SparkSession, options: Namespace) -> None:
    """Rebuild the standard zone from the landing zone, replacing its contents."""
    maintenance.rebuild_standard(spark, _resolve_zone_paths(spark, options))


def _purge(spark: SparkSession, options: Namespace) -> None:
    """Delete stops that were removed from newer timetables."""
    withdrawn = maintenance.purge_withdrawn(spark, _resolve_zone_paths(spark, options))
    logger.info("Deleted %d withdrawn stop(s)", withdrawn.count())


def _republish(spark: SparkSession, options: Namespace) -> None:
    """Republish the standard zone to a log."""
    publish.republish_standard(
        spark, _resolve_zone_paths(spark, options), options.log, options.run_id
    )


def _history(spark: SparkSession, options: Namespace) -> None:
    """Write the full change history of each stop in the log."""
    maintenance.build_stop_history(spark, options.log, options.target)


def _maintain(spark: SparkSession, options: Namespace) -> None:
    """Recover failed merges, then archive rows past their retention period."""
    zones = _resolve_zone_paths(spark, options)
    cutoffs = {
        name: day
        for name in ZONE_TIME_COLUMNS
        if (day := getattr(options, f"keep_{name}_from"))
    }
    retention.maintain(
        spark, zones, ZonePaths.under(options.archives, zones.delta), cutoffs
    )


def _star(spark: SparkSession, options: Namespace) -> None:
    """Publish the standard zone as a fact table with station, operator and run dimensions."""
    star.write_star(
        _resolve_zone_paths(spark, options).open(spark).standard.read(), options.target
    )


def _timetable(spark: SparkSession, options: Namespace) -> None:
    """Export the runs as trips, stop times and a calendar."""
    timetable.write_timetable(
        _resolve_zone_paths(spark, options).open(spark).standard.read(), options.target
    )


def _write_result(
    spark: SparkSession, run_query: Callable[[], DataFrame], target: str | None
) -> None:
    if target is None:
        run_query().show()
        return
    with Location(spark, target).staged() as staging:
        run_query().write.parquet(staging.path)


def _sql(spark: SparkSession, options: Namespace) -> None:
    """Run SQL against the landing, quality and standard views, and show or write the result."""
    zones = _resolve_zone_paths(spark, options)
    date_range = DateRange(options.first_day, options.last_day)
    run_query = partial(analyst.run_sql, spark, zones, options.statement, date_range)
    _write_result(spark, run_query, options.target)


def _query(spark: SparkSession, options: Namespace) -> None:
    """Show the first rows of a named query, or write the full result as Parquet."""
    if options.delta and not ZonePaths.found_under(spark, options.data).delta:
        raise MissingTableError(f"No Delta zones at {options.data}")
    _write_result(
        spark,
        partial(discover_queries()[options.name], spark, options.data),
        options.target,
    )


def _summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0]


def build_parser() -> ArgumentParser:
    """Build the CLI parser. Parsing stores the selected subcommand's handler in ``command``."""
    parser = ArgumentParser(
        "railhouse", description="Turn a feed of train messages into tables."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(name: str, command: Command, *locations: str) -> ArgumentParser:
        subparser = subparsers.add_parser(name, help=_summary(command))
        subparser.set_defaults(command=command)
        for location in locations:
            subparser.add_argument(
                f"--{location}", required=True, help=_LOCATION_HELP[location]
            )
        if {"zones", "data"}.intersection(locations):
            add_flag(
                subparser,
                "--delta",
                "the zones are Delta tables; existing ones are recognised",
            )
        return subparser

    def add_flag(subparser: ArgumentParser, name: str, help_text: str) -> None:
        subparser.add_argument(name, action="store_true", help=help_text)

    publish_cmd = add_command("publish", _publish, "responses", "log")
    run_cmd = add_command("run", _run, "log", "zones")
    catch_up_cmd = add_command("catch-up", _catch_up, "log", "zones", "checkpoint")
    follow_cmd = add_command("follow", _follow, "log", "zones", "checkpoint")
    stream_cmd = add_command("stream", _stream_job, "source", "target", "checkpoint")
    dedup_cmd = add_command("drop-copies", _drop_copies, "log", "target", "checkpoint")
    quarantine_cmd = add_command("quarantine", _quarantine, "log", "zones", "target")
    add_command("land-missing", _land_missing, "log", "zones")
    add_command("compact", _compact, "zones", "target")
    add_command("rebuild", _rebuild, "zones")
    add_command("purge", _purge, "zones")
    republish_cmd = add_command("republish", _republish, "zones", "log")
    add_command("history", _history, "log", "target")
    maintain_cmd = add_command("maintain", _maintain, "zones", "archives")
    add_command("star", _star, "zones", "target")
    add_command("timetable", _timetable, "zones", "target")
    sql_cmd = add_command("sql", _sql, "zones")
    query_cmd = add_command("query", _query, "data")
    subparsers.add_parser("list", help="List the named queries.").set_defaults(
        command=None
    )

    for subparser in (publish_cmd, run_cmd, quarantine_cmd, republish_cmd):
        subparser.add_argument(
            "--run-id", type=WriteId, help="give it again to resume the run"
        )
    for subparser in (run_cmd, catch_up_cmd):
        add_flag(
            subparser,
            "--only-if-newer",
            "never let an older message replace a stored row",
        )
    for subparser in (follow_cmd, stream_cmd, dedup_cmd):
        subparser.add_argument(
            "--interval", default=Stream.interval, help='such as "1 minute"'
        )
        subparser.add_argument(
            "--batch-limit", type=int, help="most files or records per batch"
        )
        add_flag(
            subparser,
            "--until-caught-up",
            "end once the data that is there now is done",
        )
    add_flag(run_cmd, "--stop-before-merge", "end after the quality report")
    dedup_cmd.add_argument("--forget-after", help='bounds the state, such as "7 days"')
    stream_cmd.add_argument("job", choices=STREAM_JOBS)
    query_cmd.add_argument(
        "name", choices=discover_queries(), metavar="NAME", help="see the list command"
    )
    sql_cmd.add_argument("statement", help="Spark SQL")
    for subparser in (query_cmd, sql_cmd):
        subparser.add_argument("--target", help=_LOCATION_HELP["target"])
    date_kwargs = {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"}
    for bound in ("first", "last"):
        sql_cmd.add_argument(
            f"--{bound}-day", help=f"the {bound} day to read", **date_kwargs
        )
    for zone in ZONE_TIME_COLUMNS:
        maintain_cmd.add_argument(
            f"--keep-{zone}-from", help="archive the days before", **date_kwargs
        )
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return its exit status."""
    options = build_parser().parse_args(argv)
    if options.command is None:
        for name, query in discover_queries().items():
            print(f"{name}: {_summary(query)}")
        return 0
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("railhouse").setLevel(logging.INFO)
    try:
        options.command(spark or build_session(), options)
    except (MissingTableError, FileExistsError) as error:
        logger.error("%s", error)
        return 1
    return 0
