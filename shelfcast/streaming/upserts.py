"""Merge-on-read Parquet tables for streaming upserts."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, desc, lit, to_date
from pyspark.sql.types import StructType

from shelfcast.operators.joins import prefilter_by_keys
from shelfcast.periods import is_on_days
from shelfcast.sources import files, schemas
from shelfcast.sources.buckets import compute_bucket_id
from shelfcast.sources.tables import ParquetTable, conform_to_schema, create_empty_df

_COMMIT_MARKER = "_COMPLETE"


@dataclass(frozen=True)
class UpsertTable:
    """A merge-on-read table with one current row per key.

    Each batch writes its changed rows to its own ``batch=N`` directory, and reads return the latest row per
    key. Upserts are therefore idempotent, and their cost scales with the change rather than the table size.

    Every ``compact_every`` directories are compacted into one, and the results are compacted in turn, so each
    row is rewritten a logarithmic number of times. Directories superseded by a compaction may be expired.

    Attributes:
        lowest_wins: Precedence columns. A row with lower values takes precedence over a newer row.
        day_column: A date or timestamp column that is immutable for a key. Files are sorted by it so that
            lookups can skip the row groups and pages of other days.
        n_buckets: The number of hash buckets per directory, for keys without a ``day_column``. A lookup by the
            full key reads only the matching buckets. Must not change for the lifetime of the table.
    """

    spark: SparkSession
    path: str
    schema: StructType
    key: tuple[str, ...]
    lowest_wins: tuple[str, ...] = ()
    day_column: str | None = None
    compact_every: int = 16
    n_buckets: int = 1

    def read(self, before_batch: int | None = None) -> DataFrame:
        """Return the current rows, or a snapshot as of the start of ``before_batch``."""
        return self._winners(self._versions(before_batch))

    def sharing(
        self, rows: DataFrame, columns: Sequence[str], before_batch: int | None = None
    ) -> DataFrame:
        """Like ``read``, but prefiltered to match ``rows`` on ``columns``, which must be immutable for a key."""
        day = to_date(self.day_column) if self.day_column else lit(0)
        prune_buckets = self.n_buckets > 1 and tuple(columns) == self.key
        bucket = (
            compute_bucket_id(self.schema, self.key, self.n_buckets)
            if prune_buckets
            else lit(0)
        )
        row_count, days, buckets = rows.agg(
            count("*"), collect_set(day), collect_set(bucket)
        ).first()
        versions_df = self._versions(
            before_batch, buckets=buckets if prune_buckets else None
        )
        if self.day_column:
            versions_df = versions_df.filter(is_on_days(self.day_column, days))
        return self._winners(prefilter_by_keys(versions_df, rows, columns, row_count))

    def upsert(self, changes_df: DataFrame, batch_id: int) -> DataFrame:
        """Upsert a batch's changed rows, compacting when due, and return the batch's rows that were written."""
        compaction_span = 1
        while (batch_id + 1) % (compaction_span * self.compact_every) == 0:
            compaction_span *= self.compact_every
        df = conform_to_schema(changes_df, self.schema).withColumn(
            "_batch", lit(batch_id)
        )
        if compaction_span > 1:
            df = self._winners(
                self._versions(batch_id, batch_id + 1 - compaction_span).unionByName(
                    df
                ),
                "_batch",
            )
        batch_table = ParquetTable(self.spark, self._folder(batch_id), self._numbered)
        if self.n_buckets > 1:
            bucket = compute_bucket_id(self.schema, self.key, self.n_buckets)
            df = df.withColumn("bucket", bucket).hint("rebalance", "bucket")
            bucketed_schema = schemas.schema(self._numbered, bucket=schemas.INT)
            batch_table = replace(
                batch_table, schema=bucketed_schema, partition_by=("bucket",)
            )
        batch_table.replace(
            df.sortWithinPartitions(self.day_column) if self.day_column else df
        )
        files.write_json(
            self.spark,
            f"{batch_table.path}/{_COMMIT_MARKER}",
            {"first_batch": batch_id + 1 - compaction_span},
        )
        return (
            batch_table.read()
            .filter(col("_batch") == batch_id)
            .select(*self.schema.names)
        )

    @property
    def _numbered(self) -> StructType:
        return schemas.schema(self.schema, _batch=schemas.BIGINT)

    def _versions(
        self,
        before_batch: int | None,
        first_batch: int = 0,
        buckets: list[int] | None = None,
    ) -> DataFrame:
        batch_dirs = []
        for batch_id in reversed(
            files.list_int_partition_values(self.spark, self.path, "batch")
        ):
            marker_path = f"{self._folder(batch_id)}/{_COMMIT_MARKER}"
            in_range = batch_id >= first_batch and (
                before_batch is None or batch_id < before_batch
            )
            if in_range and files.exists(self.spark, marker_path):
                batch_dirs.append(self._folder(batch_id))
                before_batch = files.read_json(self.spark, marker_path)["first_batch"]
        if not batch_dirs:
            return create_empty_df(self.spark, self._numbered)
        versions_df = (
            self.spark.read.schema(self._numbered)
            .option("basePath", self.path)
            .parquet(*batch_dirs)
        )
        # Empty batch directories have no bucket partitions, so the column may be missing.
        if buckets is not None and "bucket" in versions_df.columns:
            versions_df = versions_df.filter(col("bucket").isin(buckets))
        return versions_df.select(*self._numbered.names)

    def _winners(self, versions_df: DataFrame, *extra_columns: str) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*self.key).orderBy(*self.lowest_wins, desc("_batch"))
        )
        current_df = versions_df.withColumn("_standing", row_number).filter(
            "_standing = 1"
        )
        return current_df.select(*self.schema.names, *extra_columns)

    def _folder(self, batch_id: int) -> str:
        return f"{self.path}/batch={batch_id}"
