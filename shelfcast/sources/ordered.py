"""Row numbering for Parquet tables that were written in sorted order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, length

from shelfcast.session import is_broadcast_enabled


def with_storage_row_number(
    df: DataFrame, group_columns: Sequence[str], output_column: str = "row_position"
) -> DataFrame:
    """Add a 1-based row number within each group, following storage order.

    ``df`` must be read directly from Parquet files that each belong to one group, as when the table
    is partitioned by ``group_columns``. The row number is the row's index in its file plus the row count
    of the group's earlier files, so only one count per file is sorted, regardless of group size.
    """
    rows = df.withColumns(
        {"_file": col("_metadata.file_name"), "_index": col("_metadata.row_index")}
    )
    # Part numbers are padded to five digits, so a longer name is a later file.
    file_window = Window.partitionBy(*group_columns).orderBy(length("_file"), "_file")
    offsets = (
        rows.groupBy(*group_columns, "_file")
        .count()
        .select(
            *group_columns,
            "_file",
            (F.sum("count").over(file_window) - col("count")).alias("_before"),
        )
    )
    # Safe to broadcast: there is one offset per file, and the driver already holds the file listing.
    with_offsets = rows.join(
        broadcast(offsets) if is_broadcast_enabled(df.sparkSession) else offsets,
        [*group_columns, "_file"],
    )
    return with_offsets.select(
        *df.columns, expr("_before + _index + 1").alias(output_column)
    )
