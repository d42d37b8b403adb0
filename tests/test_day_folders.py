"""Tests for overwriting individual days in a month-partitioned table."""

from pathlib import Path

import pytest

from shelfcast.periods import Period
from shelfcast.sources import schemas
from shelfcast.sources.monthly import MonthPartitionedTable
from shelfcast.sources.tables import create_small_df
from tests.rows import day, values


@pytest.fixture
def store(spark, tmp_path):
    return MonthPartitionedTable(
        spark,
        str(tmp_path / "store"),
        schemas.schema(oper_day=schemas.DATE, version=schemas.INT),
    )


def make_version_df(spark, version, days=(0, 1, 40)):
    return create_small_df(
        spark, [(day(n), version) for n in days], "oper_day date, version int"
    )


def test_write_days_splits_month_once_then_preserves_files_of_other_days(spark, store):
    store.replace(make_version_df(spark, 1))
    store.write_days(make_version_df(spark, 2), [day(0)])
    assert values(store.read(), "version") == [2, 2, 1]

    files_before = store.file_names()
    store.write_days(make_version_df(spark, 3), [day(1)])
    files_after = store.file_names()
    assert values(store.read(), "version") == [2, 3, 1]
    assert [
        old == new
        for month in files_before
        for old, new in zip(files_before[month], files_after[month])
    ] == [True, False, True]


def test_day_partitioned_month_can_be_overwritten_or_cleared(spark, store):
    store.write_days(make_version_df(spark, 1), [day(0), day(40)])
    store.replace(make_version_df(spark, 2, days=[1]), Period(start=day(1)))
    assert values(store.read(), "version") == [1, 2]
    store.write_days(make_version_df(spark, 3), [day(1), day(40)])
    assert values(store.read(), "version") == [3, 3, 3]


def test_retry_after_failed_month_split_loses_no_data(spark, store, monkeypatch):
    store.replace(make_version_df(spark, 1))
    with monkeypatch.context() as patch, pytest.raises(AttributeError):
        patch.delattr(MonthPartitionedTable, "_overwrite")
        store.write_days(make_version_df(spark, 2), [day(0)])
    store.write_days(make_version_df(spark, 2), [day(0)])
    assert values(store.read(), "version") == [2, 2, 1]


def test_detects_unreadable_file_in_day_partition(spark, store):
    store.write_days(make_version_df(spark, 1), [day(0)])
    # Simulate a corrupt file by writing bytes that are not valid Parquet.
    Path(store.path, "ym=2024-01", "dd=02", "part-broken.parquet").write_bytes(
        b"cut short"
    )
    assert [Path(path).name for path in values(store.unreadable_files(), "path")] == [
        "part-broken.parquet"
    ]
