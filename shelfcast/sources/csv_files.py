"""Read and write CSV files with a header row and an explicit schema."""

from __future__ import annotations

import csv
import logging
from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, expr, from_csv, inline, lit
from pyspark.sql.types import DataType, DateType, DecimalType, StructField, StructType

from shelfcast.errors import ValidationError
from shelfcast.periods import ALL_TIME, Period
from shelfcast.sources import files, schemas
from shelfcast.sources.csv_records import split_records
from shelfcast.sources.monthly import read_monthly_outputs
from shelfcast.sources.tables import create_empty_df

log = logging.getLogger(__name__)

# RFC 4180: quotes are escaped by doubling, values may span lines, and whitespace is part of the value.
_DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
READ_OPTIONS = {
    **_DIALECT,
    "multiLine": True,
    "mode": "FAILFAST",
    "enforceSchema": False,
}
_RECORD_OPTIONS = {**_DIALECT, "header": False, "mode": "FAILFAST"}


def write_csv(
    rows: DataFrame, path: str, mode: str = "error", partition_by: Sequence[str] = ()
) -> None:
    """Write UTF-8 CSV files, preserving commas, quotes, line breaks and surrounding whitespace."""
    rows.write.options(**_DIALECT).partitionBy(*partition_by).csv(path, mode=mode)


def read_csv(
    spark: SparkSession, path: str, schema: StructType, *, multi_line: bool = True
) -> DataFrame:
    """Read an uncompressed CSV file or folder, matching columns by header name.

    Empty values become null, and a value that cannot be cast to its declared type fails the read. Values may
    span lines, which limits Spark's reader to one task per file. Files larger than a split are therefore
    parsed in parallel with ``split_records``, unless their quoting is malformed. If no value spans lines,
    disable ``multi_line`` so that Spark splits the files natively, which saves a scan and a shuffle.
    """
    header_line = _read_header_line(spark, path)
    if not header_line:
        return create_empty_df(spark, schema)
    header = next(csv.reader([header_line]))
    if missing_cols := [name for name in schema.names if name not in header]:
        raise ValidationError(f"{path} lacks the columns {', '.join(missing_cols)}")
    # Spark applies a schema by position, so read the columns as strings in file order and then cast by name.
    string_schema = schemas.schema(schemas.fields_of_type(schemas.STRING, *header))
    if multi_line and files.exceeds_split_size(spark, path):
        if (records_df := split_records(spark, path, header_line)) is not None:
            parsed_record = from_csv(
                "record", lit(string_schema.toDDL()), _RECORD_OPTIONS
            )
            return records_df.select(inline(array(parsed_record))).select(
                *map(_strict_cast, schema)
            )
        log.warning(
            "the quotes or headers in %s are irregular, so each of its files is parsed by one task",
            path,
        )
    raw_df = spark.read.options(**READ_OPTIONS).csv(
        path, schema=string_schema, multiLine=multi_line
    )
    return (raw_df.hint("rebalance") if multi_line else raw_df).select(
        *map(_strict_cast, schema)
    )


def read_monthly_csv(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    period: Period = ALL_TIME,
    *,
    multi_line: bool = True,
) -> DataFrame:
    """Read the ``YYYY-MM`` exports that overlap the period using ``read_csv``; ``ym`` identifies the source export."""
    read_export = partial(read_csv, spark, schema=schema, multi_line=multi_line)
    return read_monthly_outputs(spark, folder, schema, period.touches, read_export)


def _read_header_line(spark: SparkSession, export_path: str) -> str:
    """Read the header line of an export's first non-empty file. The other files are validated against it."""
    is_folder = files.is_folder(spark, export_path)
    for path in (
        [f"{export_path}/{name}" for name in files.list_names(spark, export_path)]
        if is_folder
        else [export_path]
    ):
        if line := files.read_first_line(spark, path).removeprefix(
            "\N{BYTE ORDER MARK}"
        ):
            return line
    return ""


def _get_validation_pattern(data_type: DataType) -> str | None:
    if isinstance(data_type, DecimalType):
        return f"[+-]?[0-9]*([.][0-9]{{0,{data_type.scale}}}0*)?"
    return "[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}" if isinstance(data_type, DateType) else None


def _strict_cast(field: StructField) -> Column:
    """Cast a string column to its declared type, raising an error on invalid values.

    Spark's CSV conversion would parse ``1,5`` as 15, round off extra decimal places, and accept a bare year as a date.
    """
    quoted_name = f"`{field.name}`"
    type_name = field.dataType.simpleString()
    cast_sql = f"try_cast({quoted_name} AS {type_name})"
    if pattern := _get_validation_pattern(field.dataType):
        cast_sql = (
            rf"CASE WHEN {quoted_name} RLIKE r'\A *({pattern}) *\z' THEN {cast_sql} END"
        )
    error_sql = f"raise_error(concat('column {field.name}: \"', {quoted_name}, '\" does not fit {type_name}'))"
    return expr(
        f"CASE WHEN {quoted_name} <> '' THEN coalesce({cast_sql}, {error_sql}) END AS {quoted_name}"
    )
