"""Helpers for reading file streams and running streaming queries."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from shelfcast.functions.calendar import year_month
from shelfcast.session import changed_settings, writing
from shelfcast.sources.monthly import MonthPartitionedTable
from shelfcast.sources.tables import conform_to_schema
from shelfcast.streaming.upserts import UpsertTable

# Without a watermark the state has an entry per key ever seen. RocksDB keeps it on disk instead of the
# heap, and changelog checkpointing uploads only each batch's changes. Session settings take precedence.
_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def read_file_stream(
    spark: SparkSession, folder: str, schema: StructType, files_per_batch: int = 1000
) -> DataFrame:
    """Stream Parquet files from a folder and its subfolders, at most ``files_per_batch`` per micro-batch."""
    reader = spark.readStream.schema(schema).options(
        maxFilesPerTrigger=files_per_batch, recursiveFileLookup=True
    )
    return reader.parquet(folder)


def start_foreach_batch(
    stream: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    output_path: str,
    trigger_interval: str | None,
) -> StreamingQuery:
    """Start a query that calls ``process_batch`` with each micro-batch's new or updated rows and its batch ID.

    With a ``trigger_interval``, such as ``"5 minutes"``, the query keeps running. Otherwise it processes all
    available data and stops. The last batch is replayed after a failure, so ``process_batch`` must be idempotent.
    """
    spark = stream.sparkSession
    writer = stream.writeStream.outputMode("update").foreachBatch(process_batch)
    writer = (
        writer.trigger(processingTime=trigger_interval)
        if trigger_interval
        else writer.trigger(availableNow=True)
    )
    missing_settings = {
        name: value
        for name, value in _STATE_STORE_SETTINGS.items()
        if spark.conf.get(name, None) is None
    }
    # A query copies the session's settings when it starts, so they can be restored right afterwards.
    with changed_settings(spark, missing_settings):
        return writer.start(checkpointLocation=f"{output_path}/_checkpoint")


def deduplicate_batch(
    batch_df: DataFrame, seen_table: UpsertTable, batch_id: int
) -> DataFrame:
    """Return the batch's distinct, previously unseen rows and record them in ``seen_table``.

    Unlike Spark's built-in streaming deduplication, this drops duplicates before the shuffle and compares only
    against previously seen rows for the batch's days. Rows are never dropped for being late.
    """
    seen_rows = seen_table.sharing(batch_df, seen_table.key, before_batch=batch_id)
    return seen_table.upsert(
        conform_to_schema(batch_df, seen_table.schema).distinct().exceptAll(seen_rows),
        batch_id,
    )


def append_batch(rows: DataFrame, table: MonthPartitionedTable, batch_id: int) -> None:
    """Append a batch, overwriting the output of any earlier attempt. No other job may write to ``table``."""
    rows = conform_to_schema(rows, table.schema).withColumns(
        {"ym": year_month(table.day_column), "batch": lit(batch_id)}
    )
    writer = rows.write.option("partitionOverwriteMode", "dynamic")
    with writing(rows.sparkSession):
        writer.parquet(table.path, mode="overwrite", partitionBy=["ym", "batch"])


def read_appended_rows(table: MonthPartitionedTable) -> DataFrame:
    """Read the rows that ``append_batch`` has written to a table."""
    return (
        table.spark.read.schema(table.schema)
        .parquet(table.path)
        .select(*table.schema.names)
    )
