"""Snapshot of the feed's five tables, used as input to the named queries."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from railhouse.operators.messages import decode_messages
from railhouse.schemas import RESPONSES_SCHEMA
from railhouse.scratch import create_scratch_folder
from railhouse.sources.log import ParquetLog
from railhouse.sources.tables import AppendTable
from railhouse.sources.zones import (
    ZonePaths,
    landing_table,
    quality_table,
    standard_table,
)


@dataclass(frozen=True)
class Snapshot:
    """Read-only access to the tables in ``folder``. Jobs write to :meth:`working_zones`."""

    spark: SparkSession
    folder: str

    @property
    def responses_path(self) -> str:
        return f"{self.folder}/api_responses.parquet"

    @property
    def log_path(self) -> str:
        return f"{self.folder}/train_messages.parquet"

    @cached_property
    def zone_paths(self) -> ZonePaths:
        return ZonePaths.found_under(self.spark, self.folder)

    def responses(self) -> DataFrame:
        return AppendTable(self.spark, self.responses_path, RESPONSES_SCHEMA).read()

    def log(self) -> DataFrame:
        return ParquetLog(self.spark, self.log_path).read()

    def messages(self) -> DataFrame:
        """Return the log records with their values decoded to strings."""
        return decode_messages(self.log())

    def landing(self) -> DataFrame:
        return landing_table(
            self.spark, self.zone_paths.landing, self.zone_paths.delta
        ).read()

    def quality(self) -> DataFrame:
        return quality_table(
            self.spark, self.zone_paths.quality, self.zone_paths.delta
        ).read()

    def standard(self) -> DataFrame:
        return standard_table(
            self.spark, self.zone_paths.standard, self.zone_paths.delta
        ).read()

    def working_zones(self, *zones_to_seed: str) -> ZonePaths:
        """Create zones in a scratch folder, seeding the named ones from this snapshot."""
        paths = ZonePaths.under(create_scratch_folder(self.spark).path)
        target_zones = paths.open(self.spark)
        source_zones = self.zone_paths.open(self.spark)
        for name in zones_to_seed:
            source_zone = getattr(source_zones, name)
            path = getattr(self.zone_paths, name)
            if not source_zone.is_plain_parquet():
                path = (create_scratch_folder(self.spark) / name).path
                source_zone.read().write.parquet(path)
            getattr(target_zones, name).start_from(path)
        return paths
