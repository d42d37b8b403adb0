"""Tests for CSV and Parquet readers and writers."""

from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from shelfcast.errors import NotStoredError
from shelfcast.periods import Period
from shelfcast.session import changed_settings
from shelfcast.sources import schemas
from shelfcast.sources.csv_files import read_csv, read_monthly_csv, write_csv
from shelfcast.sources.monthly import MonthPartitionedTable, read_month_range
from shelfcast.sources.scratch import materialize, create_scratch_folder
from shelfcast.sources.tables import ParquetTable
from tests.compare import assert_same_rows
from tests.rows import make_arrow_table, day, make_raw_df, make_stock_series, values

NEW_ITEMS_HEADER = "is_new,goods_code_1c,shop,oper_day"


def test_csv_round_trip_preserves_special_characters_and_resolves_columns_by_name(
    spark, tmp_path
):
    names = [
        'a, "b"',
        " padded ",
        "two\nlines",
        "two\r\nlines",
        "back\\slash",
        "Әже",
        "#hash",
        "null",
        None,
    ]
    january_df = make_raw_df(
        spark,
        "leftovers",
        make_stock_series(subgroup=names, goods_code="007", stock=-0.001),
    )
    february_df = make_raw_df(
        spark, "leftovers", make_stock_series(31, subgroup=names, price=None)
    )
    write_csv(january_df, str(tmp_path / "2024-01"))
    write_csv(
        february_df.select(*reversed(february_df.columns)), str(tmp_path / "2024-02")
    )
    (tmp_path / "notes.txt").write_text("not an export")

    actual_df = read_monthly_csv(spark, str(tmp_path), schemas.LEFTOVERS)
    assert_same_rows(actual_df.drop("ym"), january_df.union(february_df))
    assert values(actual_df, "ym", by=("oper_day",)) == ["2024-01"] * len(names) + [
        "2024-02"
    ] * len(names)
    assert read_monthly_csv(
        spark, str(tmp_path), schemas.LEFTOVERS, Period.months("2024-03")
    ).isEmpty()


def test_reads_single_csv_file_with_bom_crlf_and_extra_column(spark, tmp_path):
    path = tmp_path / "2024-01.csv"
    path.write_bytes(
        f'{NEW_ITEMS_HEADER},note\r\n"",007,1,2024-01-01,extra\r\n'.encode("utf-8-sig")
    )
    assert read_monthly_csv(spark, str(tmp_path), schemas.NEW_ITEMS).collect() == [
        ("2024-01", day(0), 1, "007", None)
    ]


@pytest.mark.parametrize(
    ("kind", "text"),
    [
        (schemas.PRICE, '"1,5"'),
        (schemas.PRICE, "1.005"),
        (schemas.BIGINT, "1.5"),
        (schemas.DATE, "2024-02-30"),
        (schemas.DATE, "2024"),
        (schemas.PRICE, "12345678901"),
        (schemas.DATE, "2024-01-05 garbage"),
        (schemas.PRICE, "1e-3"),
        (schemas.PRICE, "12345e-3"),
        (schemas.PRICE, "."),
    ],
)
def test_csv_read_fails_on_value_invalid_for_column_type(spark, tmp_path, kind, text):
    (tmp_path / "data.csv").write_text(f"value\n{text}\n")
    with pytest.raises(Exception, match="does not fit"):
        read_csv(
            spark, str(tmp_path / "data.csv"), schemas.schema(value=kind)
        ).collect()


def test_csv_rows_are_repartitioned_before_casting(spark, tmp_path, capsys):
    (tmp_path / "data.csv").write_text("value\n-.5\n+7.\n1.2500\n")
    df = read_csv(
        spark, str(tmp_path / "data.csv"), schemas.schema(value=schemas.PRICE)
    )
    df.explain()
    plan = capsys.readouterr().out
    assert (
        plan.index("does not fit")
        < plan.index("Exchange RoundRobin")
        < plan.index("FileScan csv")
    )
    assert values(df, "value") == [-0.5, 1.25, 7]


def test_month_range_read_prunes_files_and_tolerates_missing_months(spark, tmp_path):
    old_schema_table = make_arrow_table(
        "leftovers", [{"oper_day": date(2024, 2, 9)}]
    ).drop_columns("stock")
    pq.write_table(old_schema_table, tmp_path / "2024-02.parquet")
    pq.write_table(
        make_arrow_table("leftovers", [{"oper_day": date(2024, 4, 30)}]),
        tmp_path / "2024-04.parquet",
    )
    # Deliberately invalid Parquet, so the test fails if this file is opened.
    (tmp_path / "2024-05.parquet").write_text("must not be opened")

    def read_range(first_day, last_day):
        df = read_month_range(
            spark, str(tmp_path), schemas.LEFTOVERS, Period.days(first_day, last_day)
        )
        return values(df, "ym", "is_lookback", "stock")

    assert read_range(date(2024, 1, 15), date(2024, 4, 1)) == [
        ("2024-02", False, None),
        ("2024-04", False, 20),
    ]
    assert read_range(date(2024, 3, 1), date(2024, 3, 31)) == [("2024-02", True, None)]
    assert read_range(date(2024, 2, 2), date(2024, 2, 20)) == []


def test_period_overwrite_preserves_other_days_and_clears_emptied_partitions(
    spark, tmp_path
):
    table = MonthPartitionedTable(spark, str(tmp_path / "store"), schemas.LEFTOVERS)
    with pytest.raises(NotStoredError):
        table.read()
    table.replace(
        make_raw_df(
            spark, "leftovers", [{"oper_day": day(n)} for n in (1, 20, 40, 70, 85)]
        )
    )
    table.replace(
        make_raw_df(spark, "leftovers", [{"oper_day": day(n)} for n in (2, 21)]),
        Period(day(10), day(80)),
    )
    assert values(table.read(), "oper_day") == [day(1), day(21), day(85)]

    table.replace(
        make_raw_df(spark, "leftovers", [{"oper_day": day(40)}]), Period(start=day(31))
    )
    assert values(table.read(), "oper_day") == [day(1), day(21), day(40)]
    table.replace(make_raw_df(spark, "leftovers", [{"oper_day": day(70)}]))
    assert values(table.read(), "oper_day") == [day(70)]


def test_few_files_option_writes_one_file_per_month(spark, tmp_path):
    table = MonthPartitionedTable(
        spark, str(tmp_path), schemas.LEFTOVERS, few_files=True
    )
    table.replace(
        make_raw_df(spark, "leftovers", make_stock_series(price=[1] * 60)).repartition(
            6, "oper_day"
        )
    )
    assert list(map(len, table.file_names().values())) == [1, 1]


def test_materialize_writes_to_session_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
    stored_df = materialize(spark.range(3), "numbers")
    assert all(
        (checkpoint_dir or "shelfcast-") in path for path in stored_df.inputFiles()
    )


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(SimpleNamespace(conf={}, sparkContext=context), "rows")


def test_partially_written_table_raises_instead_of_reading_as_empty(spark, tmp_path):
    table = ParquetTable(
        spark, str(tmp_path / "table"), schemas.schema(id=schemas.BIGINT)
    )
    with changed_settings(
        spark, {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}
    ):
        table.replace(spark.range(3))
    assert table.read().count() == 3
    with pytest.raises(Exception, match="stopped midway"):
        table.replace(
            spark.range(3).selectExpr(
                "if(id < 2, id, raise_error('stopped midway')) AS id"
            )
        )
    with pytest.raises(NotStoredError):
        table.read()
