"""Checkpointing and caching of intermediate results that tolerates executor loss."""

from __future__ import annotations

import atexit
import re
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from railhouse.sources.files import Location

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder is None:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                f"Set {SHARED_FOLDER_SETTING} to a folder on shared storage"
            )
        folder = tempfile.mkdtemp(prefix="railhouse-")
        atexit.register(shutil.rmtree, folder, ignore_errors=True)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder


def create_scratch_folder(spark: SparkSession) -> Location:
    """Create an empty folder on shared storage that is deleted when the application exits."""
    folder = Location(spark, get_shared_folder(spark)) / f"railhouse-{uuid.uuid4().hex}"
    folder.create_temporary_folder()
    return folder


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared folder, truncating the lineage."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def materialize_as_table(rows: DataFrame, compression: str | None = None) -> DataFrame:
    """Write ``rows`` to temporary Parquet files and read them back.

    Use this instead of :func:`checkpoint` for iterative self-joins. A checkpoint retains Spark's
    size estimate, which each iteration raises to a power until planning stalls on a number with
    millions of digits. A written table reports its actual size.
    """
    path = (create_scratch_folder(rows.sparkSession) / "rows").path
    rows.write.parquet(path, compression=compression)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for reuse within a ``with`` block. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
