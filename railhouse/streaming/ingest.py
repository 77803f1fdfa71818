"""Streaming ingestion jobs, from API responses through to the zones."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from railhouse.functions.times import to_micros
from railhouse.operators.merge import is_later_in_log
from railhouse.operators.messages import stop_rows
from railhouse.plans.batch import read_landed_messages, merge_latest, report_quality
from railhouse.plans.publish import publish_elements
from railhouse.schemas import LOG_SCHEMA, LOG_POSITION, STOP_ROWS_SCHEMA
from railhouse.sources.log import open_log
from railhouse.sources.tables import AppendTable, WriteId
from railhouse.sources.zones import ZonePaths, landing_table
from railhouse.streaming.stream import Stream

# Duplicates of a message are salted into this many buckets, so at most this many reach the final stage.
_DEDUP_SALT_BUCKETS = 1024


def start_publishing(stream: Stream, log: str) -> StreamingQuery:
    """Publish responses to the log as they are stored."""
    target = open_log(stream.spark, log)
    return stream.for_each_batch(
        stream.responses(),
        lambda batch, write_id: publish_elements(batch, target, write_id),
    )


def start_landing(stream: Stream, landing_path: str) -> StreamingQuery:
    """Append each log message to the landing zone exactly once."""
    landing = landing_table(stream.spark, landing_path)
    return stream.for_each_batch(stream.messages(), landing.append)


def start_flattening(stream: Stream, table_path: str) -> StreamingQuery:
    """Append each message's stop rows to a Parquet table, exactly once."""
    return stream.append_to(
        stop_rows(stream.messages()).select(*STOP_ROWS_SCHEMA.names), table_path
    )


def start_zones_stream(stream: Stream, zone_paths: ZonePaths) -> StreamingQuery:
    """Run the main job as a stream: land each batch, report its quality and merge it.

    Merged rows are stored with their log position, so the last row in log order takes precedence
    regardless of which batch it arrives in.
    """
    zones = zone_paths.open(stream.spark)

    def process_batch(batch: DataFrame, write_id: WriteId) -> None:
        zones.landing.append(batch, write_id)
        if not zones.landing.read_write(write_id).isEmpty():
            messages = read_landed_messages(zones.landing, write_id)
            report_quality(messages, zones.quality, write_id)
            merge_latest(messages, zones.standard, write_id, is_later_in_log())

    return stream.for_each_batch(stream.messages(), process_batch)


def _with_digest_and_salt(records: DataFrame) -> DataFrame:
    return records.where(F.col("msg_value").isNotNull()).withColumns(
        {
            "digest": F.unhex(F.sha2("msg_value", 256)),
            "salt": F.pmod(F.xxhash64(*LOG_POSITION), _DEDUP_SALT_BUCKETS),
        }
    )


def deduplicate_records(
    records: DataFrame, forget_after: str | None = None
) -> DataFrame:
    """Return one log record per distinct non-null value. Only digests are kept in state.

    ``forget_after``, such as ``"7 days"``, sets a state TTL: a value is evicted that long after it
    arrived, and a later duplicate is emitted again. The TTL uses processing time, so late messages
    are not dropped. Records are first deduplicated on a salted key to limit skew, because one
    stuck producer can account for much of a batch.
    """
    df = _with_digest_and_salt(records)
    if forget_after:
        timestamped = df.withColumn("arrived", F.current_timestamp())
        df = timestamped.withWatermark("arrived", forget_after)
    for key in (["digest", "salt"], ["digest"]):
        df = (
            df.dropDuplicatesWithinWatermark(key)
            if forget_after
            else df.dropDuplicates(key)
        )
    return df.select(*LOG_SCHEMA.names)


def start_dropping_copies(
    stream: Stream, output_log_path: str, forget_after: str | None = None
) -> StreamingQuery:
    """Write each distinct message to a Parquet log once; see :func:`deduplicate_records`."""
    return stream.append_to(
        deduplicate_records(stream.records(), forget_after), output_log_path
    )


def start_dropping_recent_copies(
    stream: Stream, output_log_path: str, horizon: str = "1 hour"
) -> StreamingQuery:
    """Emit each message unless a duplicate was emitted within ``horizon`` in event time.

    Unlike processing time, event time also bounds the state while catching up on a backlog. A
    message that is ``horizon`` behind the latest timestamp of earlier batches can no longer be
    deduplicated. Spark would drop it as late, so it is emitted from an unchecked branch of the
    stream instead.
    """
    output = AppendTable(stream.spark, output_log_path, LOG_SCHEMA)
    event_time = F.timestamp_micros(to_micros(F.col("message_timestamp")))
    records = _with_digest_and_salt(stream.records())
    deduplicated = (
        records.withColumn("sent", event_time)
        .withWatermark("sent", horizon)
        .dropDuplicatesWithinWatermark(["digest", "salt"])
        .dropDuplicatesWithinWatermark(["digest"])
    )
    checked = deduplicated.select(*LOG_SCHEMA.names, F.lit(True).alias("is_checked"))

    def process_batch(batch: DataFrame, write_id: WriteId) -> None:
        is_after_watermark = event_time > stream.watermark(write_id)
        output.append(
            batch.where(F.col("is_checked") == is_after_watermark).drop("is_checked"),
            write_id,
        )

    return stream.update(
        output,
        checked.union(records.select(*LOG_SCHEMA.names, F.lit(False))),
        process_batch,
    )
