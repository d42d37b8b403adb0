"""Split large CSV files into records in parallel, even when quoted values contain line breaks.

Spark can read a file as lines from any split. Only a line with an odd number of quotes opens or closes a multiline
record, so the count of such lines before a given line determines whether it is inside one, and which. Each split
computes a running count, offset by the totals of the file's earlier splits. Lines are then grouped by record index,
which reassembles records even across split boundaries.

This requires RFC 4180-compliant quoting, so every line is validated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_and,
    col,
    collect_list,
    concat,
    expr,
    lit,
    monotonically_increasing_id,
    octet_length,
    regexp_replace,
    replace,
    row_number,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from shelfcast.sources.scratch import materialize

_UNCLOSED_QUOTED_FIELD_PATTERN = '"(?:[^"]++|"")*+'
_FIELD_PATTERN = f'(?:{_UNCLOSED_QUOTED_FIELD_PATTERN}"|[^",\\r]*+)'
_WELL_FORMED_LINE_PATTERN = f"\\A(?:{_FIELD_PATTERN},)*+(?:{_FIELD_PATTERN}\\r?|{_UNCLOSED_QUOTED_FIELD_PATTERN})\\z"


def _read_lines_with_offsets(
    spark: SparkSession, path: str, header_line: str
) -> DataFrame:
    """Read each ``line`` with its position, validity (``is_regular``) and prior odd-quote line count (``odd_before``)."""
    lines_df = spark.read.text(path, lineSep="\n").select(
        col("_metadata.file_path").alias("file"),
        col("_metadata.file_block_start").alias("split"),
        col("value").alias("line"),
        ((octet_length("value") - octet_length(replace("value", lit('"')))) % 2).alias(
            "odd"
        ),
    )
    prior_splits_window = (
        Window.partitionBy("file")
        .orderBy("split")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    splits_df = lines_df.groupBy("file", "split").agg(F.sum("odd").alias("odd"))
    splits_df = splits_df.select(
        "file",
        "split",
        zeroifnull(F.sum("odd").over(prior_splits_window)).alias("odd_before"),
    )

    # A single task reads each split sequentially, even on retry, so these IDs preserve line order.
    lines_df = lines_df.withColumn("position", monotonically_increasing_id()).join(
        splits_df, ["file", "split"]
    )
    running_window = (
        Window.partitionBy("file", "split")
        .orderBy("position")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    lines_df = lines_df.withColumns(
        {
            "odd_before": col("odd_before")
            + F.sum("odd").over(running_window)
            - col("odd"),
            "is_header": (col("split") == 0) & (row_number().over(running_window) == 1),
        }
    )
    line_to_validate = when(
        col("odd_before") % 2 == 1, concat(lit('"'), "line")
    ).otherwise(col("line"))
    header_matches = ~col("is_header") | col("line").isin(
        header_line, header_line + "\r"
    )
    return lines_df.withColumn(
        "is_regular", line_to_validate.rlike(_WELL_FORMED_LINE_PATTERN) & header_matches
    )


def split_records(spark: SparkSession, path: str, header_line: str) -> DataFrame | None:
    """Return the text of each ``record`` in a CSV file or folder, without headers, empty lines or line terminators.

    Returns None if quote counting is unreliable: a quote appears in an unquoted value or is never closed, a line ends
    with a bare carriage return, or a file's header differs from ``header_line``.
    """
    lines_df = materialize(
        _read_lines_with_offsets(spark, path, header_line), "csv-lines"
    )
    is_well_formed = bool_and("is_regular") & (F.sum("odd") % 2 == 0)
    if (
        not lines_df.groupBy("file")
        .agg(is_well_formed.alias("is_sound"))
        .filter("NOT is_sound")
        .isEmpty()
    ):
        return None
    lines_df = lines_df.filter("NOT is_header")
    is_single_line = expr("odd = 0 AND odd_before % 2 = 0")
    sorted_lines = sort_array(collect_list(struct("split", "position", "line")))["line"]
    lines_by_record = lines_df.filter(~is_single_line).groupBy(
        "file", expr("odd_before DIV 2")
    )
    multiline_df = lines_by_record.agg(array_join(sorted_lines, "\n").alias("line"))
    records_df = (
        lines_df.filter(is_single_line)
        .select("line")
        .union(multiline_df.select("line"))
    )
    # Match Spark's CSV reader: when a record ends with CRLF, normalize CRLF to LF inside its values too.
    normalized_line = when(
        col("line").endswith("\r"), regexp_replace("line", r"\r(?=\n|\z)", "")
    ).otherwise(col("line"))
    return records_df.select(normalized_line.alias("record")).filter("record <> ''")
