"""Shared support for streaming jobs: sources, checkpoints, triggers and exactly-once writes."""

from __future__ import annotations

import json
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from railhouse.operators.messages import decode_messages
from railhouse.schemas import RESPONSES_SCHEMA
from railhouse.sources.files import Location
from railhouse.sources.keyed import KeyedTable
from railhouse.sources.log import open_log
from railhouse.sources.tables import AppendTable, WriteId

BatchHandler = Callable[[DataFrame, WriteId], None]


@dataclass(frozen=True)
class Stream:
    """The source, checkpoint location and trigger settings of a streaming job.

    By default a batch starts as soon as there is new data. ``interval``, such as ``"1 minute"``,
    sets the trigger interval; ``until_caught_up`` stops the job once it has processed the data
    available at startup. ``batch_limit`` is the maximum number of files or Kafka records per batch.
    """

    spark: SparkSession
    source: str
    checkpoint_path: str
    interval: str = "0 seconds"
    until_caught_up: bool = False
    batch_limit: int | None = None

    def responses(self) -> DataFrame:
        """Stream the source as a directory of fetched responses."""
        return AppendTable(self.spark, self.source, RESPONSES_SCHEMA).read_stream(
            self.batch_limit
        )

    def records(self) -> DataFrame:
        """Stream the source as a log, starting from the earliest offsets."""
        return open_log(self.spark, self.source).read_stream(self.batch_limit)

    def messages(self) -> DataFrame:
        """Stream the log's records, decoded to text."""
        return decode_messages(self.records())

    def state_path(self, name: str) -> str:
        """Return the path for a state table, under the checkpoint so that it shares its lifecycle."""
        return f"{self.checkpoint_path}/{name}"

    def watermark(self, write_id: WriteId) -> Column:
        """Read a batch's watermark from the offset log, which Spark writes before the batch runs."""
        offset_file = Location(
            self.spark, f"{self.checkpoint_path}/offsets/{write_id.sequence}"
        )
        batch_metadata = json.loads(offset_file.read_bytes().splitlines()[1])
        return F.timestamp_millis(F.lit(batch_metadata["batchWatermarkMs"]))

    def append_to(self, df: DataFrame, path: str) -> StreamingQuery:
        """Append rows to a Parquet directory using Spark's built-in exactly-once file sink."""
        return self._writer(df).start(path, "parquet")

    def for_each_batch(
        self, df: DataFrame, handler: BatchHandler, output_mode: str = "append"
    ) -> StreamingQuery:
        """Pass each batch to ``handler`` with a write id that is stable across replays.

        The write id includes the checkpoint's query id, so a new stream starting from batch 0 is
        not mistaken for a replay.
        """
        metadata_file = Location(self.spark, self.checkpoint_path) / "metadata"

        def process_batch(batch: DataFrame, batch_id: int) -> None:
            handler(batch, WriteId(metadata_file.read_note()["id"], batch_id))

        return (
            self._writer(df).outputMode(output_mode).foreachBatch(process_batch).start()
        )

    def update(
        self, table: KeyedTable | AppendTable, updates: DataFrame, handler: BatchHandler
    ) -> StreamingQuery:
        """Write a stateful stream's updates to the table via ``handler``, skipping committed batches."""

        def process_batch_once(batch: DataFrame, write_id: WriteId) -> None:
            if table.holds(write_id):
                # Spark only advances its state when the batch is evaluated, so force a no-op write.
                batch.write.format("noop").mode("append").save()
            else:
                handler(batch, write_id)

        return self.for_each_batch(updates, process_batch_once, "update")

    def upsert_into(
        self, aggregate: DataFrame, table: KeyedTable, keep_if: Column | None = None
    ) -> StreamingQuery:
        """Keep a table in sync with a streaming aggregate by upserting each batch's updated rows."""
        return self.update(table, aggregate, partial(table.merge, keep_if=keep_if))

    def _writer(self, df: DataFrame) -> DataStreamWriter:
        writer = df.writeStream.option("checkpointLocation", self.checkpoint_path)
        if self.until_caught_up:
            return writer.trigger(availableNow=True)
        return writer.trigger(processingTime=self.interval)
