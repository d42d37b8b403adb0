"""Versioned outputs. Each write creates a new version, so a failed write causes no data loss."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from shelfcast.errors import NotStoredError
from shelfcast.sources import files
from shelfcast.sources.buckets import BucketedTable
from shelfcast.sources.scratch import materialize
from shelfcast.sources.tables import ParquetTable, create_empty_df

_COMMIT_MARKER = "_COMPLETE"


@dataclass(frozen=True)
class VersionStore:
    """A folder of ``version=N`` subfolders, where the latest committed version is current."""

    spark: SparkSession
    path: str

    def folder(self, version: int) -> str:
        """Return the folder of the given version."""
        return f"{self.path}/version={version}"

    def current_number(self) -> int | None:
        """Return the latest committed version number, or ``None`` if there is none."""
        versions = reversed(self._numbers())
        return next(
            (
                v
                for v in versions
                if files.exists(self.spark, f"{self.folder(v)}/{_COMMIT_MARKER}")
            ),
            None,
        )

    def current(self) -> str | None:
        """Return the folder of the latest committed version, or ``None`` if there is none."""
        version = self.current_number()
        return None if version is None else self.folder(version)

    def require_current(self) -> str:
        """Return the folder of the latest committed version. Raise ``NotStoredError`` if there is none."""
        folder = self.current()
        if folder is None:
            raise NotStoredError(f"no complete version is stored at {self.path}")
        return folder

    def next_number(self) -> int:
        """Return the next unused version number."""
        return max(self._numbers(), default=0) + 1

    def publish(self, version: int) -> None:
        """Commit a version by writing its marker. An uncommitted version is never current."""
        files.write_json(
            self.spark, f"{self.folder(version)}/{_COMMIT_MARKER}", {"version": version}
        )

    @contextmanager
    def new(self) -> Iterator[str]:
        """Yield the folder for a new version, and commit it only if the block exits without an error."""
        version = self.next_number()
        yield self.folder(version)
        self.publish(version)

    def _numbers(self) -> list[int]:
        return files.list_int_partition_values(self.spark, self.path, "version")


@dataclass(frozen=True)
class VersionedTable(VersionStore):
    """A version store with one Parquet table per version."""

    schema: StructType
    partition_by: tuple[str, ...] = ()

    def read(self) -> DataFrame:
        """Read the current version. Raise ``NotStoredError`` if none has been saved."""
        return self._table(self.require_current()).read()

    def read_or_empty(self) -> DataFrame:
        """Read the current version, or return an empty DataFrame if none has been saved."""
        return (
            self.read() if self.current() else create_empty_df(self.spark, self.schema)
        )

    def save(self, rows: DataFrame) -> None:
        """Save ``rows`` as the new current version. They may be derived from the version they replace."""
        with self.new() as folder:
            self._table(folder).replace(rows)

    def _table(self, folder: str) -> ParquetTable:
        return ParquetTable(self.spark, folder, self.schema, self.partition_by)


@dataclass(frozen=True)
class VersionedBucketedTable(VersionedTable):
    """A versioned table that is bucketed by ``key``."""

    key: tuple[str, ...] = ()

    def save(self, rows: DataFrame) -> None:
        with self.new() as folder:
            self._table(folder).write(materialize(rows, "unbucketed"))

    def _table(self, folder: str) -> BucketedTable:
        return BucketedTable(self.spark, folder, self.schema, self.key)
