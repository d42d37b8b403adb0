"""Tables hash-bucketed by a key, so that joins and lookups on that key avoid a shuffle."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, pmod
from pyspark.sql.types import StructType

from shelfcast.errors import NotStoredError
from shelfcast.session import use_concurrent_writers, writing
from shelfcast.sources import files
from shelfcast.sources.scratch import create_scratch_folder
from shelfcast.sources.tables import conform_to_schema, create_empty_df

_COMMIT_MARKER = "_BUCKETS"
# Spark's limit on the number of buckets.
_MAX_BUCKETS = 100_000

# Rows per scratch bucket: the minimum that justifies a separate task, and roughly the maximum that sorts in memory.
_FEWEST_ROWS, _MOST_ROWS = 20_000, 1_000_000
# Maximum open bucket files per task. A task that sees more buckets falls back to sorting its remaining rows.
_MAX_BUCKET_WRITERS = 16


def compute_bucket_id(
    schema: StructType, key: tuple[str, ...], n_buckets: int
) -> Column:
    """Compute the bucket ID that Spark assigns to a row, after casting the key columns to their ``schema`` types."""
    return pmod(
        F.hash(*(col(name).cast(schema[name].dataType) for name in key)), n_buckets
    )


@contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique table name and drop it on exit. Bucketing requires a catalog table; its external files remain."""
    table_name = f"buckets_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")


def _read_buckets(
    spark: SparkSession, location: str, schema: StructType, layout: str
) -> DataFrame:
    columns_ddl = ", ".join(
        f"`{field.name}` {field.dataType.simpleString()}" for field in schema
    )
    location = location.replace("\\", "\\\\").replace("'", "\\'")
    with _temporary_table_name(spark) as table_name:
        spark.sql(
            f"CREATE TABLE {table_name} ({columns_ddl}) USING parquet {layout} LOCATION '{location}'"
        )
        return spark.table(table_name)


def estimate_bucket_count(stored_df: DataFrame) -> int:
    """Estimate the bucket count for a table the size of ``stored_df``, scaling with row count and cluster size."""
    row_count = stored_df.count()
    parallelism = stored_df.sparkSession.sparkContext.defaultParallelism
    return min(
        max(row_count // _MOST_ROWS + 1, min(row_count // _FEWEST_ROWS, parallelism)),
        _MAX_BUCKETS,
    )


def materialize_by(
    rows: DataFrame, label: str, key: tuple[str, ...], n_buckets: int
) -> DataFrame:
    """Like ``materialize``, but bucketed so that downstream joins, windows and aggregations on ``key`` need no shuffle.

    The write does not shuffle either: each task writes its own file per bucket. Parquet takes about a third of the
    disk space of a shuffle, so this pays off even for data read once. The trade-off is that Spark cannot split a
    skewed bucket.
    """
    spark = rows.sparkSession
    location = files.qualify_path(spark, f"{create_scratch_folder(spark, label)}/rows")
    writer = rows.write.format("parquet").bucketBy(n_buckets, *key)
    with _temporary_table_name(spark) as table_name, writing(
        spark
    ), use_concurrent_writers(spark, _MAX_BUCKET_WRITERS):
        writer.saveAsTable(table_name, path=location, compression="zstd")
    return _read_buckets(
        spark,
        location,
        rows.schema,
        f"CLUSTERED BY ({', '.join(key)}) INTO {n_buckets} BUCKETS",
    )


@dataclass(frozen=True)
class BucketedTable:
    """A write-once Parquet table bucketed by ``key``, with one sorted file per bucket.

    Joins on the key do not shuffle the table, and key lookups read only the matching bucket files.

    Attributes:
        bucket_rows: Target rows per bucket. Joins run one task per bucket, so there is at least one bucket per core.
    """

    spark: SparkSession
    path: str
    schema: StructType
    key: tuple[str, ...]
    bucket_rows: int = 20_000

    @classmethod
    def scratch(
        cls,
        rows: DataFrame,
        key: tuple[str, ...],
        row_count: int | None = None,
        **size: int,
    ) -> BucketedTable:
        """Write ``rows`` to a scratch table that is deleted when the application exits."""
        table = cls(
            rows.sparkSession,
            f"{create_scratch_folder(rows.sparkSession, 'buckets')}/rows",
            rows.schema,
            key,
            **size,
        )
        table.write(rows, row_count)
        return table

    def write(self, rows: DataFrame, row_count: int | None = None) -> None:
        """Write the table to an empty folder. Without an approximate ``row_count``, the input is read twice."""
        target_buckets = (
            rows.count() if row_count is None else row_count
        ) // self.bucket_rows
        n_buckets = min(
            max(target_buckets, self.spark.sparkContext.defaultParallelism),
            _MAX_BUCKETS,
        )
        writer = (
            conform_to_schema(rows, self.schema)
            .repartition(n_buckets, *self.key)
            .write.format("parquet")
        )
        with _temporary_table_name(self.spark) as table_name:
            writer.bucketBy(n_buckets, *self.key).sortBy(*self.key).saveAsTable(
                table_name, path=self._location
            )
        files.write_json(
            self.spark, f"{self.path}/{_COMMIT_MARKER}", {"buckets": n_buckets}
        )

    def read(self) -> DataFrame:
        """Read the table with its bucketing metadata. Raises ``NotStoredError`` if it is missing or incomplete."""
        key_sql = ", ".join(self.key)
        layout = f"CLUSTERED BY ({key_sql}) SORTED BY ({key_sql}) INTO {self.bucket_count()} BUCKETS"
        return _read_buckets(self.spark, self._location, self.schema, layout)

    def buckets_of(self, rows: DataFrame) -> DataFrame:
        """Read the buckets that the keys in ``rows`` hash to, pruning all other files."""
        bucket_id_col = compute_bucket_id(self.schema, self.key, self.bucket_count())
        # Spark appends the bucket ID to each file name, just before the extensions.
        bucket_ids = ",".join(
            f"{bucket_id:05d}"
            for bucket_id in rows.agg(collect_set(bucket_id_col)).first()[0]
        )
        if not bucket_ids:
            return create_empty_df(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(
            self.path, pathGlobFilter=f"*_{{{bucket_ids}}}.*"
        )

    def bucket_count(self) -> int:
        """Return the number of buckets in the stored table."""
        if not files.exists(self.spark, f"{self.path}/{_COMMIT_MARKER}"):
            raise NotStoredError(
                f"no complete table is stored at {self.path}; run the job that writes it first"
            )
        return files.read_json(self.spark, f"{self.path}/{_COMMIT_MARKER}")["buckets"]

    @property
    def _location(self) -> str:
        return files.qualify_path(self.spark, self.path)
