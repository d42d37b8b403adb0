"""Tables that are partitioned, read and overwritten by month."""

from __future__ import annotations

import re
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, date_format, lit
from pyspark.sql.types import StructType

from shelfcast.errors import NotStoredError
from shelfcast.functions.calendar import year_month
from shelfcast.periods import ALL_TIME, Period, month_name, month_start, is_on_days
from shelfcast.session import use_concurrent_writers, writing
from shelfcast.sources import files, schemas
from shelfcast.sources.scratch import materialize
from shelfcast.sources.tables import ParquetTable, conform_to_schema, create_empty_df

# A monthly output is a file or folder named 2024-01, 2024-01.<extension> or ym=2024-01.
_OUTPUT_NAME_PATTERN = re.compile(r"(?:ym=)?([0-9]{4}-(?:0[1-9]|1[0-2]))(?:\.\w+)?")

# Written after the first successful write. The folder alone is not enough, as a failed write may leave one behind.
_COMMIT_MARKER = "_COMPLETE"

# A month may be subpartitioned by day (``dd=DD``). The marker is added once all its day partitions are written.
_DAY_FOLDER, _BY_DAY = "dd", "_BY_DAY"

# Maximum concurrent file writers per task. A task that sees more months falls back to sorting its remaining rows.
_MAX_MONTH_WRITERS = 16


@dataclass(frozen=True)
class MonthPartitionedTable:
    """A Parquet table with one ``ym=YYYY-MM`` partition per month of ``day_column``.

    Attributes:
        few_files: Rebalance rows by month before writing to produce fewer, evenly sized files.
    """

    spark: SparkSession
    path: str
    schema: StructType
    day_column: str = "oper_day"
    few_files: bool = False

    def exists(self) -> bool:
        """Return whether the table has ever been written successfully, even with no rows."""
        return files.exists(self.spark, f"{self.path}/{_COMMIT_MARKER}")

    def months(self, period: Period = ALL_TIME) -> list[str]:
        """List the month partitions that overlap the period, oldest first."""
        return [
            month
            for month in files.list_partition_values(self.spark, self.path, "ym")
            if period.touches(month)
        ]

    def file_names(self, period: Period = ALL_TIME) -> dict[str, list[str]]:
        """List the files of each month partition that overlaps the period. Every write generates new file names."""
        return {
            month: self._files_in(self._folder(month)) for month in self.months(period)
        }

    def read(
        self, period: Period = ALL_TIME, *, skip_unreadable: bool = False
    ) -> DataFrame:
        """Read the rows in the period, without listing or opening the files of other months."""
        rows = self.read_months(self.months(period), skip_unreadable=skip_unreadable)
        return rows.filter(period.holds(self.day_column))

    def read_months(
        self, months: Sequence[str], *, skip_unreadable: bool = False
    ) -> DataFrame:
        """Read all rows of the given month partitions."""
        if not self.exists():
            raise NotStoredError(
                f"nothing is stored at {self.path}; run the job that writes it first"
            )
        reader = self.spark.read.schema(self.schema).option(
            "ignoreCorruptFiles", skip_unreadable
        )
        return reader.parquet(*map(self._folder, months), recursiveFileLookup=True)

    def unreadable_files(self, period: Period = ALL_TIME) -> DataFrame:
        """Return the ``path`` of each corrupt file in the period.

        A file is corrupt if it has no valid footer, or fewer readable rows than its footer reports.
        """
        months = self.months(period)
        path = col("_metadata.file_path").alias("path")
        per_file = self.read_months(months, skip_unreadable=True).groupBy(path)
        footer_counts = per_file.agg(count("*").alias("rows"))
        # The predicate is always true; it only forces Spark to decode every column.
        decoded_counts = per_file.agg(
            count_if(F.hash(*self.schema.names) >= -(2**31)).alias("rows")
        )
        all_files = self.spark.read.load(
            list(map(self._folder, months)), "binaryFile", recursiveFileLookup=True
        )
        return all_files.select(path).join(
            footer_counts.intersect(decoded_counts), "path", "left_anti"
        )

    def replace(
        self,
        rows: DataFrame,
        period: Period = ALL_TIME,
        *,
        order_by: Sequence[str] = (),
    ) -> None:
        """Overwrite the period with the ``rows`` that fall in it, preserving all other days.

        Partitions outside the period are not rewritten. A month inside it that has no input rows is
        truncated, so give the period a start date if the input no longer covers the oldest months.
        """
        rows = conform_to_schema(rows, self.schema).filter(
            period.holds(self.day_column)
        )
        previous_files = self.file_names(period)
        if partial_months := [
            month for month in previous_files if not period.covers(month)
        ]:
            preserved_rows = self.read_months(partial_months).filter(
                ~period.holds(self.day_column)
            )
            rows = rows.unionByName(materialize(preserved_rows, "kept-days"))
        self.write_months(rows, order_by=order_by)
        for month, names in self.file_names(period).items():
            if names and names == previous_files.get(month):
                self._write_empty(month)

    def write_months(self, rows: DataFrame, *, order_by: Sequence[str] = ()) -> None:
        """Fully overwrite the month partitions present in ``rows``, and no others.

        With ``order_by``, a month's rows are sorted across its files, taken in file name order. The
        sort is range-partitioned, so a large month is spread over many tasks and files. With neither ``order_by``
        nor ``few_files``, there is no extra shuffle, and each task writes one file per month in its input.
        """
        rows = conform_to_schema(rows, self.schema).withColumn(
            "ym", year_month(self.day_column)
        )
        if order_by:
            rows = rows.orderBy("ym", *order_by)
        elif self.few_files:
            rows = rows.hint("rebalance", "ym")
        self._overwrite(rows, "ym")

    def write_days(self, rows: DataFrame, days: Collection[date]) -> None:
        """Overwrite the given days without rewriting other day partitions. Each day must be present in ``rows``.

        This requires months to be subpartitioned by day. An affected month that is not (it is new, was last written
        as a whole or is partially written) is rebuilt from all its ``rows``, so a failed write is safe to retry.
        """
        months = sorted(set(map(month_name, days)))
        months_to_rebuild = [
            month
            for month in months
            if not files.exists(self.spark, f"{self._folder(month)}/{_BY_DAY}")
        ]
        write_filter = is_on_days(self.day_column, days)
        existing_months = self.months()
        for month in months_to_rebuild:
            write_filter |= Period.months(month).holds(self.day_column)
            if month in existing_months:
                self._write_empty(month)
        partition_columns = {
            "ym": year_month(self.day_column),
            _DAY_FOLDER: date_format(self.day_column, "dd"),
        }
        rows = (
            conform_to_schema(rows, self.schema)
            .filter(write_filter)
            .withColumns(partition_columns)
        )
        self._overwrite(rows.hint("rebalance", *partition_columns), *partition_columns)
        for month in months_to_rebuild:
            files.write_json(self.spark, f"{self._folder(month)}/{_BY_DAY}", {})

    def _overwrite(self, rows: DataFrame, *partition_columns: str) -> None:
        writer = rows.write.options(
            partitionOverwriteMode="dynamic", compression="zstd"
        )
        with writing(rows.sparkSession), use_concurrent_writers(
            rows.sparkSession, _MAX_MONTH_WRITERS
        ):
            writer.parquet(self.path, mode="overwrite", partitionBy=partition_columns)
        if not self.exists():
            files.write_json(self.spark, f"{self.path}/{_COMMIT_MARKER}", {})

    def _files_in(self, folder: str) -> list[str]:
        names = files.list_names(self.spark, folder)
        day_partitions = [name for name in names if name.startswith(f"{_DAY_FOLDER}=")]
        return [
            f"{day}/{name}"
            for day in day_partitions
            for name in self._files_in(f"{folder}/{day}")
        ] or names

    def _write_empty(self, month: str) -> None:
        """Truncate a month with an empty partitioned write, which unlike an unpartitioned one leaves no data file."""
        table = ParquetTable(
            self.spark,
            self._folder(month),
            self.schema,
            partition_by=(self.day_column,),
        )
        table.replace(create_empty_df(self.spark, self.schema))

    def _folder(self, month: str) -> str:
        return f"{self.path}/ym={month}"


def read_monthly_outputs(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    month_filter: Callable[[str], bool],
    read_output: Callable[[str], DataFrame],
) -> DataFrame:
    """Union a folder's monthly outputs that pass ``month_filter``, adding the month as ``ym``. Ignore other entries."""
    if not files.exists(spark, folder):
        raise NotStoredError(f"there is no folder {folder}")
    rows = create_empty_df(
        spark, schemas.schema(schemas.schema(ym=schemas.STRING), schema)
    )
    for name in files.list_names(spark, folder):
        if (name_match := _OUTPUT_NAME_PATTERN.fullmatch(name)) and month_filter(
            name_match[1]
        ):
            rows = rows.unionByName(
                read_output(f"{folder}/{name}").withColumn("ym", lit(name_match[1]))
            )
    return rows


def read_month_range(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    period: Period,
    lookback_months: int = 1,
) -> DataFrame:
    """Read the full months that start within the period, plus the preceding ``lookback_months``.

    ``folder`` holds one Parquet output per month. Columns are matched by name, and missing columns
    are null. ``ym`` identifies the row's source month and ``is_lookback`` flags the lookback months.
    Months without an output contribute no rows, and outputs outside the range are not opened.
    """
    first_day, _ = period.bounds()
    first_month = month_name(
        month_start(month_name(first_day), 0 if first_day.day == 1 else 1)
    )
    lookback_start = month_start(first_month, -lookback_months)

    def is_in_range(month: str) -> bool:
        return (
            month_start(first_month) in period
            and lookback_start <= month_start(month) < period.end
        )

    rows = read_monthly_outputs(
        spark, folder, schema, is_in_range, spark.read.schema(schema).parquet
    )
    return rows.select(
        "ym", (col("ym") < first_month).alias("is_lookback"), *schema.names
    )
