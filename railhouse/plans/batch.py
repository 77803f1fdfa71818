"""Main batch job: ingest the log, report data quality, and upsert into the standard zone.

The log is read once into the landing zone, and downstream steps read from there. This persists
the raw messages before any processing can fail, and keeps all three zones consistent even while
the log grows. Each step is a single write tagged with the run ID, so restarting with the same ID
skips the completed steps.
"""

from __future__ import annotations

import logging
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from railhouse.operators.merge import is_newer, classify_merge_actions
from railhouse.operators.messages import decode_messages, stop_rows
from railhouse.operators.skew import spread
from railhouse.operators.standardize import standard_rows
from railhouse.quality.report import (
    CRITICAL_FIELDS,
    counts_to_report,
    compute_quality_counts,
)
from railhouse.schemas import MESSAGES_SCHEMA, STOP_ID
from railhouse.scratch import materialize_as_table
from railhouse.sources.keyed import KeyedTable
from railhouse.sources.log import WHOLE_LOG, OffsetRange, open_log
from railhouse.sources.tables import DAY, WriteId
from railhouse.sources.zones import AppendZone, KeyedZone, ZonePaths

logger = logging.getLogger(__name__)


def read_landed_messages(landing: AppendZone, write_id: WriteId) -> DataFrame:
    """Read the messages that one run or batch wrote to the landing zone."""
    return spread(landing.read_write(write_id, MESSAGES_SCHEMA))


def report_quality(messages: DataFrame, quality: AppendZone, write_id: WriteId) -> None:
    """Append one data quality report covering all stop rows in ``messages``."""
    counts = compute_quality_counts(stop_rows(messages, CRITICAL_FIELDS))
    quality.append(counts_to_report(counts, datetime.now(UTC)), write_id)


def merge_latest(
    messages: DataFrame,
    standard: KeyedZone,
    write_id: WriteId,
    update_condition: Column | None = None,
) -> None:
    """Upsert the latest stop row per ID, creating the zone if it does not exist."""
    standard.merge(standard_rows(stop_rows(messages)), write_id, update_condition)


def merge_with_actions(
    messages: DataFrame, standard: KeyedTable, write_id: WriteId
) -> DataFrame:
    """Upsert like :func:`merge_latest`; return whether each ID was inserted, updated or unchanged."""
    standard.adopt()
    latest = materialize_as_table(standard_rows(stop_rows(messages)))
    before = standard.read_stored()
    standard.merge(latest, write_id)
    partition_filter = within_last_merge(standard)
    source_ids = latest.select(STOP_ID).hint("merge")
    upserted = (
        standard.read_stored()
        .where(partition_filter)
        .join(source_ids, STOP_ID, "left_semi")
    )
    return classify_merge_actions(before.where(partition_filter), upserted)


def within_last_merge(standard: KeyedTable) -> Column:
    """Return a filter matching the date partitions rewritten by the latest merge."""
    return ~F.col(DAY).cast("string").isin(standard.untouched_days())


def run_batch(
    spark: SparkSession,
    log: str,
    zone_paths: ZonePaths,
    run_id: WriteId | None = None,
    *,
    offsets: OffsetRange = WHOLE_LOG,
    only_if_newer: bool = False,
    stop_before_merge: bool = False,
) -> DataFrame:
    """Process the log into the zones and return the messages ingested by this run.

    Existing rows are overwritten regardless of timestamp unless ``only_if_newer`` is set. With
    ``stop_before_merge``, the run stops after writing its quality report so that the report can
    be reviewed. Rerun with the same ``run_id`` to complete the merge.
    """
    run_id = run_id or WriteId()
    zones = zone_paths.open(spark)
    logger.info("Run %s: reading %s", run_id.writer, log)
    if not zones.landing.holds(run_id):
        zones.landing.append(
            decode_messages(open_log(spark, log).read(offsets)), run_id
        )
    messages = read_landed_messages(zones.landing, run_id)
    if not zones.quality.holds(run_id):
        report_quality(messages, zones.quality, run_id)
    if stop_before_merge:
        logger.info("Run %s: stopped before the merge", run_id.writer)
        return messages
    merge_latest(
        messages, zones.standard, run_id, is_newer() if only_if_newer else None
    )
    logger.info("Run %s: finished", run_id.writer)
    return messages
