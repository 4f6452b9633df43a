"""Versioned Parquet tables with idempotent writes, so a write can be retried after a failure.

Writing version N touches only the `version=N` directory. A retry overwrites that directory, and readers ignore
it until Spark has marked it complete. Versions are consecutive from 0, and concurrent writers are not supported.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cabtally.schema import column_names
from cabtally.sources import files
from cabtally.sources.parquet import write_parquet
from cabtally.sources.tables import create_empty_df

NO_VERSION = -1
VERSION_PREFIX = "version="


@dataclass(frozen=True)
class VersionedTable:
    """A table of independent versions, such as snapshots. Subclasses combine the versions into one logical table."""

    spark: SparkSession
    path: str
    schema: str

    @property
    def columns(self) -> list[str]:
        return column_names(self.schema)

    def latest_version(self) -> int:
        """Return the latest committed version, or `NO_VERSION` if there is none."""
        names = files.list_names(self.spark, self.path)
        versions = [
            int(name.removeprefix(VERSION_PREFIX))
            for name in names
            if name.startswith(VERSION_PREFIX)
        ]
        for version in sorted(versions, reverse=True):
            if files.is_complete(self.spark, self._folder(version)):
                return version
        return NO_VERSION

    def read_version(self, version: int) -> DataFrame:
        """Read the rows written in a single version."""
        if version == NO_VERSION:
            return create_empty_df(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(self._folder(version))

    def read_versions(self, start_version: int, end_version: int) -> DataFrame:
        """Read an inclusive range of versions with a `version` column, listing only their directories."""
        reader = self.spark.read.schema(f"{self.schema}, version bigint").option(
            "basePath", self.path
        )
        return reader.parquet(
            *[
                self._folder(version)
                for version in range(start_version, end_version + 1)
            ]
        )

    def write(self, df: DataFrame, version: int) -> None:
        """Write `df` as the given version."""
        write_parquet(df.select(*self.columns), self._folder(version))

    def _folder(self, version: int) -> str:
        return f"{self.path}/{VERSION_PREFIX}{version}"

    def _resolve(self, version: int | None) -> int:
        return self.latest_version() if version is None else version


class AppendTable(VersionedTable):
    """An append-only table in which each version adds rows."""

    def read(self, as_of: int | None = None) -> DataFrame:
        """Read the table as of a version, defaulting to the latest."""
        as_of = self._resolve(as_of)
        if as_of == NO_VERSION:
            return create_empty_df(self.spark, self.schema)
        all_versions = self.spark.read.schema(f"{self.schema}, version bigint").parquet(
            self.path
        )
        return all_versions.where(F.col("version") <= as_of).drop("version")

    def start_over(self) -> None:
        """Truncate any existing table at this path, removing all its versions."""
        if files.list_names(self.spark, self.path):
            write_parquet(
                create_empty_df(self.spark, f"{self.schema}, version bigint"),
                self.path,
                partition_by="version",
            )


@dataclass(frozen=True)
class SummedTable(VersionedTable):
    """A table in which each version appends partial aggregates, which `compact` merges into fewer, equivalent rows.

    Every `compact_every`-th version includes all earlier ones in compacted form, which bounds file listing on read.
    """

    compact: Callable[[DataFrame], DataFrame]
    compact_every: int = 16

    def read(self, as_of: int | None = None) -> DataFrame:
        """Read partial aggregates covering all versions through `as_of`, defaulting to the latest."""
        as_of = self._resolve(as_of)
        if as_of == NO_VERSION:
            return create_empty_df(self.spark, self.schema)
        return self.read_versions(as_of - as_of % self.compact_every, as_of).drop(
            "version"
        )

    def write(self, df: DataFrame, version: int) -> None:
        if version and version % self.compact_every == 0:
            df = df.unionByName(
                self.compact(self.read(version - 1)), allowMissingColumns=True
            )
        super().write(df, version)


@dataclass(frozen=True)
class KeyedTable(VersionedTable):
    """A merge-on-read table in which each version stores only its upserts and deletes by key.

    Every `compact_every`-th version is a full snapshot, which bounds the number of directories and
    the number of rows per key that a reader has to merge.
    """

    keys: Sequence[str]
    compact_every: int = 32

    def read(
        self,
        as_of: int | None = None,
        narrow: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> DataFrame:
        """Read the table as of a version, defaulting to the latest. `narrow` can filter keys before the merge."""
        as_of = self._resolve(as_of)
        if as_of == NO_VERSION:
            return create_empty_df(self.spark, self.schema)
        snapshot_version = as_of - as_of % self.compact_every
        if as_of == snapshot_version:
            return narrow(self.read_version(as_of))
        return self._newest(
            narrow(self._changes.read_versions(snapshot_version, as_of))
        )

    def history(self) -> DataFrame:
        """Return all current and historical rows. The result may contain duplicates."""
        changelog = AppendTable(self.spark, self.path, self._changes.schema)
        return changelog.read().where("NOT is_deleted").drop("is_deleted")

    def write(self, df: DataFrame, version: int) -> None:
        """Upsert `df`, which must have one row per key. Rows where `is_deleted` is true delete their key instead."""
        is_deleted = F.col("is_deleted") if "is_deleted" in df.columns else F.lit(False)
        changes = df.select(*self.columns, is_deleted.alias("is_deleted"))
        if version == 0:
            changes = changes.where("NOT is_deleted")
        elif version % self.compact_every == 0:
            previous = self.read(version - 1).withColumns(
                {"is_deleted": F.lit(False), "version": F.lit(version - 1)}
            )
            merged = self._newest(
                previous.unionByName(changes.withColumn("version", F.lit(version)))
            )
            changes = merged.withColumn("is_deleted", F.lit(False))
        self._changes.write(changes, version)

    @property
    def _changes(self) -> VersionedTable:
        return VersionedTable(
            self.spark, self.path, f"{self.schema}, is_deleted boolean"
        )

    def _newest(self, changes: DataFrame) -> DataFrame:
        version_rank = F.row_number().over(
            Window.partitionBy(*self.keys).orderBy(F.desc("version"))
        )
        return (
            changes.withColumn("age", version_rank)
            .where("age = 1 AND NOT is_deleted")
            .select(*self.columns)
        )
