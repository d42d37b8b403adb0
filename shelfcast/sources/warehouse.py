"""Storage layout of the job outputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from shelfcast import keys
from shelfcast.sources import schemas
from shelfcast.sources.monthly import MonthPartitionedTable
from shelfcast.sources.schemas import BOOLEAN, INT, STRING, schema
from shelfcast.sources.scratch import create_scratch_folder
from shelfcast.sources.tables import ParquetTable, RawTables
from shelfcast.sources.trend_history import TrendHistory
from shelfcast.sources.versions import (
    VersionedBucketedTable,
    VersionedTable,
    VersionStore,
)


class Warehouse:
    """The stored outputs of all jobs, under one root folder.

    With ``few_files``, monthly outputs get an extra shuffle to produce fewer, larger files. This is worthwhile
    when many tasks write to many month partitions at once.
    """

    def __init__(
        self, spark: SparkSession, root: str, *, few_files: bool = False
    ) -> None:
        self.spark = spark
        self.root = root
        self.few_files = few_files

        self.till_extracts = VersionStore(spark, f"{root}/till_extracts")
        self.stock_extracts = VersionStore(spark, f"{root}/stock_extracts")
        self.day_sheets = ParquetTable(
            spark, f"{root}/day_sheets", schemas.CLEAN_SHEETS
        )
        self.sorted_stock = self._monthly("sorted_stock", schemas.LEFTOVERS)
        self.daily_sales = self._monthly(
            "daily_sales", schema(schemas.DAILY_SALES, run_no=INT)
        )
        self.trend_history = TrendHistory(spark, f"{root}/trend_history")
        self.subgroup_trends = ParquetTable(
            spark, f"{root}/subgroup_trends", schemas.SUBGROUP_TRENDS
        )

        self.enriched = self._monthly("enriched", schemas.ENRICHED)
        self.prepared = self._monthly("prepared", schemas.PREPARED)
        self.ranges = VersionedBucketedTable(
            spark, f"{root}/ranges", schemas.RANGES, key=keys.SHOP_PRODUCT_KEY
        )
        self.normalized = self._monthly("normalized", schemas.NORMALIZED)
        self.normalized_new = self._monthly(
            "normalized_new", schema(schemas.NORMALIZED, known_series=BOOLEAN)
        )

        self.shards = ParquetTable(
            spark, f"{root}/shards", schema(schemas.NORMALIZED, shard=INT), ("shard",)
        )
        self.vocabularies = VersionedTable(
            spark, f"{root}/vocabularies", schemas.VOCABULARIES, ("column_name",)
        )
        self.predictions = self._monthly("predictions", schemas.PREDICTIONS)
        self.promotion_forecasts = self._monthly(
            "promotion_forecasts", schemas.PROMOTION_FORECASTS
        )
        self.planned_forecasts = self._monthly(
            "planned_forecasts", schemas.PLANNED_FORECASTS, "origin_day"
        )
        self.smoothing_models = VersionedTable(
            spark, f"{root}/smoothing_models", schemas.SMOOTHING_MODELS
        )
        self.progress = VersionStore(spark, f"{root}/progress")

        self.rejected_lines = self._monthly(
            "quarantine/lines", schemas.POSITIONS, "date_commit"
        )
        self.rejected_sheet_rows = ParquetTable(
            spark, f"{root}/quarantine/sheet_rows", schemas.DAY_SHEETS
        )
        self.incomplete_rows = self._monthly(
            "quarantine/incomplete_rows", schema(schemas.ENRICHED, null_columns=STRING)
        )

    def _monthly(
        self, name: str, table_schema: StructType, day_column: str = "oper_day"
    ) -> MonthPartitionedTable:
        return MonthPartitionedTable(
            self.spark, f"{self.root}/{name}", table_schema, day_column, self.few_files
        )

    @classmethod
    def scratch(cls, spark: SparkSession) -> Warehouse:
        """Create an empty, temporary warehouse for the lifetime of the application."""
        return cls(spark, create_scratch_folder(spark, "warehouse"))

    def raw_tables(self, folder: str) -> RawTables:
        """Return the raw tables in ``folder``, overridden by the latest extracts in this warehouse, if any."""
        folder_overrides = {}
        if pos_folder := self.till_extracts.current():
            folder_overrides |= dict.fromkeys(schemas.POS_TABLES, pos_folder)
        if stock_folder := self.stock_extracts.current():
            folder_overrides |= dict.fromkeys(("leftovers", "new_items"), stock_folder)
        return RawTables(self.spark, folder, folder_overrides)

    def models(self, name: str) -> VersionStore:
        """Return the version store for the named model."""
        return VersionStore(self.spark, f"{self.root}/models/{name}")

    def model_scores(self, name: str) -> MonthPartitionedTable:
        """Return the predictions table for the named model."""
        return self._monthly(f"model_scores/{name}", schemas.MODEL_SCORES)

    def expected_sales(self, name: str) -> MonthPartitionedTable:
        """Return the table of the named quantity model's forecasts, weighted by its sale probability model."""
        return self._monthly(f"expected_sales/{name}", schemas.PREDICTIONS)

    def stream_path(self, name: str) -> str:
        """Return the folder for a streaming job's output and checkpoint."""
        return f"{self.root}/streams/{name}"

    def write_report(self, name: str, report_df: DataFrame) -> DataFrame:
        """Overwrite the named report with the results of a job's latest run, and read it back."""
        table = ParquetTable(
            self.spark, f"{self.root}/reports/{name}", report_df.schema
        )
        table.replace(report_df)
        return table.read()

    def report(self, name: str) -> DataFrame:
        """Read the named report."""
        return self.spark.read.parquet(f"{self.root}/reports/{name}")
