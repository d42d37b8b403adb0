"""Scratch storage for intermediate results, shared by all executors."""

from __future__ import annotations

import tempfile

from pyspark.sql import DataFrame, SparkSession

from shelfcast.sources import files
from shelfcast.sources.tables import ParquetTable


def _get_checkpoint_dir(spark: SparkSession) -> str:
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not context.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="shelfcast-"))
    return context.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """A new, empty folder under ``spark.checkpoint.dir`` that lasts as long as the application."""
    return files.make_temporary_folder(spark, _get_checkpoint_dir(spark), label)


def materialize(
    rows: DataFrame, label: str, partition_by: tuple[str, ...] = ()
) -> DataFrame:
    """Write ``rows`` to a scratch table and read them back, so they are computed only once.

    The table survives executor loss. Because it is Parquet, downstream steps benefit from column pruning,
    and Spark plans their joins using its actual size.
    """
    spark = rows.sparkSession
    table = ParquetTable(
        spark, f"{create_scratch_folder(spark, label)}/rows", rows.schema, partition_by
    )
    table.replace(rows)
    return table.read()
