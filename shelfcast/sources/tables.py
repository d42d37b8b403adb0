"""Reading Parquet tables with declared schemas."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from shelfcast import keys
from shelfcast.errors import NotStoredError
from shelfcast.session import writing
from shelfcast.sources import files, schemas

_SUCCESS_MARKER = "_SUCCESS"


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame that the optimizer can prune from joins and unions."""
    null_columns = [
        f"CAST(NULL AS {field.dataType.simpleString()}) AS `{field.name}`"
        for field in schema
    ]
    return spark.range(1).selectExpr(*null_columns).filter("false")


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema_ddl: str
) -> DataFrame:
    """Create a DataFrame from driver-side values, such as training losses, and a DDL schema string."""
    schema, rows = StructType.fromDDL(schema_ddl), list(rows)
    # Spark turns an Arrow table into a local relation, which can be read without a Python worker.
    arrow_table = pa.table(
        {name: [row[index] for row in rows] for index, name in enumerate(schema.names)}
    )
    return spark.createDataFrame(arrow_table, schema)


def conform_to_schema(rows: DataFrame, schema: StructType) -> DataFrame:
    """Select the columns of ``schema`` from ``rows`` by name and cast them to their declared types."""
    actual_types = dict(rows.dtypes)

    def cast_if_needed(name: str, data_type: str) -> str:
        return (
            f"`{name}`"
            if actual_types.get(name) == data_type
            else f"CAST(`{name}` AS {data_type}) AS `{name}`"
        )

    return rows.selectExpr(
        *(cast_if_needed(field.name, field.dataType.simpleString()) for field in schema)
    )


@dataclass(frozen=True)
class ParquetTable:
    """A derived table that is fully overwritten on every write."""

    spark: SparkSession
    path: str
    schema: StructType
    partition_by: tuple[str, ...] = ()

    def read(self) -> DataFrame:
        """Read the table. Raise ``NotStoredError`` if it is missing or partially written."""
        if not files.exists(self.spark, f"{self.path}/{_SUCCESS_MARKER}"):
            raise NotStoredError(
                f"no complete table is stored at {self.path}; run the job that writes it first"
            )
        return (
            self.spark.read.schema(self.schema)
            .parquet(self.path)
            .select(*self.schema.names)
        )

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the table with ``rows``, dropping all existing partitions."""
        writer = conform_to_schema(rows, self.schema).write.options(
            partitionOverwriteMode="static", compression="zstd"
        )
        with writing(rows.sparkSession):
            writer.partitionBy(*self.partition_by).parquet(self.path, mode="overwrite")
        # Spark writes the marker itself, unless the cluster has turned that off.
        if not files.exists(self.spark, f"{self.path}/{_SUCCESS_MARKER}"):
            files.write_json(self.spark, f"{self.path}/{_SUCCESS_MARKER}", {})


@dataclass(frozen=True)
class RawTables:
    """A folder that holds each raw table as ``<name>.parquet``, a file or a folder of files.

    Attributes:
        other_folders: Folder overrides for tables stored elsewhere, keyed by table name.
    """

    spark: SparkSession
    folder: str
    other_folders: Mapping[str, str] | None = None

    def path(self, name: str) -> str:
        """Return the path of the named table."""
        return f"{(self.other_folders or {}).get(name, self.folder)}/{name}.parquet"

    def __getitem__(self, name: str) -> DataFrame:
        """Read the named table as delivered, including duplicate rows."""
        return self.spark.read.schema(schemas.RAW_TABLES[name]).parquet(self.path(name))

    def stock(self, *columns: str) -> DataFrame:
        """Read the stock panel, deduplicated to one row per day, shop and POS product code.

        Returns the key columns plus ``columns``, or all columns if none are given. Rows with the same key
        are exact duplicates, so ``distinct`` removes them. It deduplicates within each input split before
        the shuffle, so a heavily duplicated row does not cause skew.
        """
        rows = self["leftovers"]
        return (
            rows.select(*dict.fromkeys((*keys.SERIES_DAY_KEY, *columns)))
            if columns
            else rows
        ).distinct()
