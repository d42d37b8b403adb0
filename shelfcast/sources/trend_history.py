"""The append-only CSV history of search interest."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from shelfcast.sources import files, schemas
from shelfcast.sources.csv_files import READ_OPTIONS, write_csv
from shelfcast.sources.tables import conform_to_schema, create_empty_df

_KEY_COLUMNS = ["keywords", "trend_date"]
_STORAGE_SCHEMA = schemas.schema(schemas.TREND_HISTORY, run_no=schemas.INT)


@dataclass(frozen=True)
class TrendHistory:
    """A table with one row per keyword string and day. Each run appends to its own ``run_no=N`` partition."""

    spark: SparkSession
    path: str

    def read(self) -> DataFrame:
        """Read the history. A missing history returns no rows, while an unreadable one raises an error."""
        if not files.list_names(self.spark, self.path):
            return create_empty_df(self.spark, _STORAGE_SCHEMA)
        rows = self.spark.read.options(**READ_OPTIONS).csv(
            self.path, schema=_STORAGE_SCHEMA
        )
        # CSV cannot distinguish an empty string from null, and null keywords are never written.
        return rows.fillna({"keywords": ""})

    def append_missing(self, rows: DataFrame) -> None:
        """Append the rows whose keywords and date are not stored yet. Existing files are never rewritten."""
        new_rows = conform_to_schema(
            rows.join(self.read(), _KEY_COLUMNS, "left_anti"), schemas.TREND_HISTORY
        )
        run_no = (
            max(
                files.list_int_partition_values(self.spark, self.path, "run_no"),
                default=0,
            )
            + 1
        )
        files.make_folder(self.spark, f"{self.path}/run_no={run_no}")
        write_csv(
            new_rows.withColumn("run_no", lit(run_no)),
            self.path,
            mode="append",
            partition_by=["run_no"],
        )
