"""Replay a stored table through a streaming job, to backfill or to test restart recovery."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from railhouse.operators.skew import spread
from railhouse.scratch import create_scratch_folder
from railhouse.streaming.stream import Stream

# Batches only need to be roughly equal in size.
_QUANTILE_RELATIVE_ERROR = 0.01


def replay(
    df: DataFrame,
    order_column: str,
    start_query: Callable[[Stream], StreamingQuery],
    deliveries_per_start: Sequence[int] = (1, 1),
) -> None:
    """Feed all rows to a stream unchanged, batched by ascending ranges of ``order_column``.

    ``start_query`` starts the job. Each entry in ``deliveries_per_start`` is the number of batches
    to deliver before stopping it. For the next entry, the job restarts from its stored state alone.
    """
    scratch_dir = create_scratch_folder(df.sparkSession)
    staging_dir = scratch_dir / "waiting"
    source_dir = scratch_dir / "source"
    num_batches = sum(deliveries_per_start)
    bounds = df.approxQuantile(
        order_column,
        [i / num_batches for i in range(1, num_batches)],
        _QUANTILE_RELATIVE_ERROR,
    )
    batch_index_expr = sum(
        ((F.col(order_column) > bound).cast("int") for bound in bounds), F.lit(0)
    )
    batched = spread(df).withColumn("delivery", batch_index_expr)
    batched.write.partitionBy("delivery").parquet(staging_dir.path)
    source_dir.create_folder()

    batch_indices = iter(range(num_batches))
    for batches_in_run in deliveries_per_start:
        query = start_query(
            Stream(df.sparkSession, source_dir.path, (scratch_dir / "checkpoint").path)
        )
        try:
            for _, batch_index in zip(range(batches_in_run), batch_indices):
                partition_dir = staging_dir / f"delivery={batch_index}"
                if partition_dir.exists():
                    partition_dir.rename(source_dir / f"delivery-{batch_index}")
                    _await_batch(query)
        finally:
            query.stop()


def _await_batch(query: StreamingQuery) -> None:
    """Block until the batch that was just delivered has been processed.

    Waits twice because the first call can return early if the source was polled just before the
    files arrived.
    """
    query.processAllAvailable()
    query.processAllAvailable()
