"""Incremental batch runs that resume from the last committed log offsets."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import asdict, dataclass, field
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from railhouse.functions.times import to_utc_date
from railhouse.layout import nullable_struct
from railhouse.operators.columns import empty_dataframe
from railhouse.plans.batch import run_batch, within_last_merge
from railhouse.quality.report import TOTAL
from railhouse.schemas import DATE, LOG_POSITION, LONG, STOP_ID, TEXT, TIME
from railhouse.sources.files import Location
from railhouse.sources.log import OffsetRange, Offsets, open_log
from railhouse.sources.tables import WriteId
from railhouse.sources.zones import ZonePaths


@dataclass(frozen=True)
class Progress:
    """Checkpoint for a series of runs. A run ID consists of the series name and the run number."""

    series: str
    finished_runs: int = 0
    next_offsets: Offsets = field(default_factory=dict)

    @property
    def next_run(self) -> WriteId:
        return WriteId(self.series, self.finished_runs + 1)

    @classmethod
    def load_or_begin(cls, progress_dir: Location) -> Progress:
        filename = progress_dir.last_name("after-run-*.json")
        if filename is None:
            return cls(WriteId().writer).store(progress_dir)
        state = (progress_dir / filename).read_note()
        offsets = {
            int(partition): offset
            for partition, offset in state["next_offsets"].items()
        }
        return cls(state["series"], state["finished_runs"], offsets)

    def store(self, progress_dir: Location) -> Progress:
        with (
            progress_dir / f"after-run-{self.finished_runs:08d}.json"
        ).staged() as staging_file:
            staging_file.write_note(asdict(self))
        return self


def run_incremental(
    spark: SparkSession,
    log: str,
    zone_paths: ZonePaths,
    progress_path: str,
    end_offsets: Offsets | None = None,
    only_if_newer: bool = False,
) -> DataFrame:
    """Run the batch job from the last committed offsets and return the ingested messages.

    Offsets are committed last. If a run fails, the next call resumes it with the same run ID, so
    no data is lost or duplicated.
    """
    progress_dir = Location(spark, progress_path)
    progress = Progress.load_or_begin(progress_dir)
    run_id = progress.next_run
    offsets = OffsetRange(progress.next_offsets, end_offsets or {})
    messages = run_batch(
        spark, log, zone_paths, run_id, offsets=offsets, only_if_newer=only_if_newer
    )
    new_offsets = dict(
        messages.groupBy("msg_partition").agg(F.max("msg_offset") + 1).collect()
    )
    Progress(
        progress.series, run_id.sequence, {**progress.next_offsets, **new_offsets}
    ).store(progress_dir)
    return messages


def get_daily_end_offsets(records: DataFrame) -> dict[date, Offsets]:
    """Return the end offsets for each message arrival date, in ascending date order.

    In each partition, a day ends at the first message with a later date, so late messages are
    assigned to their arrival date. Collects one offset per partition and day to the driver.
    """
    min_offsets = records.groupBy(
        to_utc_date("message_timestamp"), "msg_partition"
    ).agg(F.min("msg_offset"))
    next_start_offsets: dict[int, int] = {}
    end_offsets_by_day: dict[date, Offsets] = {}
    for day, partition, offset in sorted(min_offsets.collect(), reverse=True):
        if offset < next_start_offsets.get(partition, offset + 1):
            if day not in end_offsets_by_day:
                end_offsets_by_day[day] = dict(next_start_offsets)
            next_start_offsets[partition] = offset
    return dict(sorted(end_offsets_by_day.items()))


@dataclass(frozen=True)
class _FinishedRun:
    """A completed run's ingested messages, quality report and standard zone snapshots.

    ``before`` and ``after`` cover only the date partitions rewritten by the merge. ``zone`` is the
    full standard zone after the run.
    """

    messages: DataFrame
    report: DataFrame
    before: DataFrame
    after: DataFrame
    zone: DataFrame

    def merged(self) -> DataFrame:
        """Return the rows upserted by this run, identified by their log positions."""
        positions = self.messages.select(*LOG_POSITION)
        return self.after.join(positions, list(LOG_POSITION), "left_semi")


def _compute_run_statistics(
    spark: SparkSession, runs: Mapping[date, _FinishedRun]
) -> DataFrame:
    """Compute one row of statistics per run from its stored output."""

    def union_runs(
        get_df: Callable[[_FinishedRun], DataFrame], **columns: DataType
    ) -> DataFrame:
        run_dfs = (
            get_df(run).select(F.lit(day), *columns) for day, run in runs.items()
        )
        return reduce(
            DataFrame.union,
            run_dfs,
            empty_dataframe(spark, nullable_struct(run_day=DATE, **columns)),
        )

    stop_columns = {STOP_ID: TEXT, "message_timestamp": TIME}
    existing = union_runs(lambda run: run.before, **stop_columns).withColumnRenamed(
        "message_timestamp", "old"
    )
    upserted = union_runs(_FinishedRun.merged, **stop_columns)
    changes = upserted.join(existing.hint("merge"), ["run_day", STOP_ID], "left")
    metric_dfs = (
        union_runs(
            lambda run: run.messages.agg(F.count("*").alias("landed")), landed=LONG
        ),
        changes.select("run_day", "old", F.col("message_timestamp").alias("new")),
        union_runs(lambda run: run.report, **{TOTAL: LONG}),
        union_runs(lambda run: run.zone.agg(F.count("*").alias("stored")), stored=LONG),
    )
    metrics = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), metric_dfs
    )
    return metrics.groupBy("run_day").agg(
        F.sum("landed").alias("messages"),
        F.sum(TOTAL).alias("stop_rows"),
        (F.count("new") - F.count("old")).alias("inserted"),
        F.count("old").alias("replaced"),
        F.count_if(F.col("new") < F.col("old")).alias("went_back"),
        F.sum("stored").alias("standard_rows"),
    )


def run_daily_backfill(
    spark: SparkSession, log: str, zone_paths: ZonePaths, progress_path: str
) -> DataFrame:
    """Backfill Parquet zones with one run per arrival date and return per-run statistics."""
    zones, runs = zone_paths.open(spark), {}
    zones.standard.adopt()
    after = zones.standard.read_stored()
    for day, end_offsets in get_daily_end_offsets(open_log(spark, log).read()).items():
        run_id = Progress.load_or_begin(Location(spark, progress_path)).next_run
        messages = run_incremental(spark, log, zone_paths, progress_path, end_offsets)
        before = after
        after = zones.standard.read_stored()
        report = zones.quality.read_write(run_id)
        partition_filter = within_last_merge(zones.standard)
        runs[day] = _FinishedRun(
            messages,
            report,
            before.where(partition_filter),
            after.where(partition_filter),
            after,
        )
    return _compute_run_statistics(spark, runs)
