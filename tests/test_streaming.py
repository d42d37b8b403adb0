"""Tests for streaming jobs: late data, duplicates, restarts and failed micro-batches."""

from datetime import datetime
from itertools import count
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from shelfcast.defaults import HOLDOUT
from shelfcast.plans import upstream
from shelfcast.session import changed_settings
from shelfcast.sources import schemas
from shelfcast.sources.monthly import MonthPartitionedTable
from shelfcast.sources.tables import RawTables, create_small_df
from shelfcast.streaming import sales, stock, trends
from shelfcast.streaming.runtime import read_appended_rows, read_file_stream
from shelfcast.streaming.upserts import UpsertTable
from tests.compare import assert_same_rows
from tests.rows import (
    make_arrow_table,
    read_data_files,
    day,
    make_raw_df,
    make_raw_tables,
    make_stock_series,
    values,
)


@pytest.fixture(autouse=True)
def few_state_partitions(spark):
    with changed_settings(spark, {"spark.sql.shuffle.partitions": 2}):
        yield


class LandingZone:
    """Landing directory for one raw table, streamed one file per micro-batch."""

    def __init__(self, spark, parent: Path, table_name: str):
        self.table = table_name
        self.folder = parent / f"landed-{table_name}"
        self.numbers = count()
        self.folder.mkdir()
        self.stream = read_file_stream(
            spark, str(self.folder), schemas.RAW_TABLES[table_name], files_per_batch=1
        )

    def land(self, rows):
        table = make_arrow_table(self.table, rows) if isinstance(rows, list) else rows
        pq.write_table(table, self.folder / f"{next(self.numbers)}.parquet")


def test_upsert_table_keeps_latest_rows_across_compactions_and_replays(spark, tmp_path):
    schema = schemas.schema(key=schemas.STRING, value=schemas.INT)
    table = UpsertTable(spark, str(tmp_path), schema, ("key",), compact_every=3)
    assert table.read().isEmpty()
    for batch_id, keys in ((0, "ab"), (1, "bc"), (2, "d"), (2, "d"), (3, "c")):
        table.upsert(
            create_small_df(
                spark, [(key, batch_id) for key in keys], "key string, value int"
            ),
            batch_id,
        )
    create_small_df(spark, [("a", 99)], "key string, value int").write.parquet(
        f"{tmp_path}/batch=4"
    )

    assert values(table.read(), "key", "value") == [
        ("a", 0),
        ("b", 1),
        ("c", 3),
        ("d", 2),
    ]
    assert values(table.read(before_batch=1), "key", "value") == [("a", 0), ("b", 0)]
    assert {Path(path).parent.name for path in table.read().inputFiles()} == {
        "batch=2",
        "batch=3",
    }


def test_upsert_returns_only_changed_rows_and_compaction_skips_older_batches(
    spark, tmp_path
):
    table = UpsertTable(
        spark, str(tmp_path), schemas.schema(key=schemas.INT), ("key",), compact_every=2
    )
    for batch_id in range(6):
        assert values(
            table.upsert(create_small_df(spark, [(batch_id,)], "key int"), batch_id),
            "key",
        ) == [batch_id]
    assert values(table.read(), "key") == list(range(6))
    assert values(spark.read.parquet(f"{tmp_path}/batch=5"), "key") == [4, 5]


def test_micro_batch_join_uses_adaptive_query_execution(
    spark, tmp_path, warehouse, monkeypatch, capsys
):
    def resolve_and_explain(*args):
        lines_df = original_resolve_batch(*args)
        lines_df.explain()
        return lines_df

    tables = make_raw_tables(spark, tmp_path / "raw", purchases=[{}])
    landing_zone = LandingZone(spark, tmp_path, "positions")
    original_resolve_batch = sales.resolve_batch
    monkeypatch.setattr(sales, "resolve_batch", resolve_and_explain)
    landing_zone.land([{}])
    sales.start_daily_sales_stream(
        landing_zone.stream, tables, warehouse
    ).awaitTermination()
    assert "AdaptiveSparkPlan" in capsys.readouterr().out


def test_unaffected_month_is_not_rewritten_across_seventeen_batches(
    spark, tmp_path, warehouse
):
    march_receipt = {"uid_purchase": "r2", "oper_day": datetime(2024, 3, 1)}
    tables = make_raw_tables(spark, tmp_path / "raw", purchases=[{}, march_receipt])
    landing_zone = LandingZone(spark, tmp_path, "positions")
    landing_zone.land([{"uid_purchase": "r2"}])
    sales.start_daily_sales_stream(
        landing_zone.stream, tables, warehouse
    ).awaitTermination()
    march_files = read_data_files(f"{warehouse.daily_sales.path}/ym=2024-03")
    for i in range(16):
        landing_zone.land([{"position_order": i % 15}])
    sales.start_daily_sales_stream(
        landing_zone.stream, tables, warehouse
    ).awaitTermination()
    assert values(warehouse.daily_sales.read(), "till_count", "run_no") == [
        (15, 17),
        (1, 1),
    ]
    assert read_data_files(f"{warehouse.daily_sales.path}/ym=2024-03") == march_files


def test_late_line_rewrites_only_its_day_partition(spark, tmp_path, warehouse):
    next_day_receipt = {"uid_purchase": "r2", "oper_day": datetime(2024, 1, 11)}
    tables = make_raw_tables(spark, tmp_path / "raw", purchases=[{}, next_day_receipt])
    landing_zone = LandingZone(spark, tmp_path, "positions")
    file_snapshots = []
    for lines in ([{}, {"uid_purchase": "r2"}], [{"position_order": 2}]):
        landing_zone.land(lines)
        sales.start_daily_sales_stream(
            landing_zone.stream, tables, warehouse
        ).awaitTermination()
        file_snapshots.append(set(read_data_files(warehouse.daily_sales.path)))
    assert {
        str(Path(name).parent) for name in file_snapshots[0] ^ file_snapshots[1]
    } == {"ym=2024-01/dd=10"}
    assert values(warehouse.daily_sales.read(), "till_count", "run_no") == [
        (2, 2),
        (1, 1),
    ]


def test_streaming_daily_sales_match_batch_output(
    spark, tmp_path, chain_dir, warehouse
):
    tables = RawTables(spark, chain_dir)
    landing_zone = LandingZone(spark, tmp_path, "positions")
    lines = pq.read_table(tables.path("positions"))
    for overlapping_batch in (lines.slice(0, 2500), lines.slice(2000)):
        landing_zone.land(overlapping_batch)
        sales.start_daily_sales_stream(
            landing_zone.stream, tables, warehouse
        ).awaitTermination()
    assert_same_rows(
        warehouse.daily_sales.read().drop("run_no"), upstream.daily_sales(tables)
    )


def test_partially_failed_batch_recovers_on_restart(
    spark, tmp_path, warehouse, monkeypatch
):
    march_receipt = {"uid_purchase": "r2", "oper_day": datetime(2024, 3, 1)}
    tables = make_raw_tables(spark, tmp_path / "raw", purchases=[{}, march_receipt])
    landing_zone = LandingZone(spark, tmp_path, "positions")

    def run_stream():
        sales.start_daily_sales_stream(
            landing_zone.stream, tables, warehouse
        ).awaitTermination()

    landing_zone.land([{"quantity": 0.004}, {"uid_purchase": "r2"}])
    run_stream()
    march_files = read_data_files(f"{warehouse.daily_sales.path}/ym=2024-03")
    landing_zone.land(
        [
            {"quantity": 0.004},
            {
                "quantity": 0.004,
                "position_order": 2,
                "date_commit": datetime(2024, 9, 1),
            },
        ]
    )
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.delattr(MonthPartitionedTable, "write_days")
        run_stream()
    run_stream()
    assert values(warehouse.daily_sales.read(), "till_count", "amount") == [
        (0.01, 200),
        (1, 100),
    ]
    assert read_data_files(f"{warehouse.daily_sales.path}/ym=2024-03") == march_files


def test_receipts_and_lines_reconcile_regardless_of_arrival_order(
    spark, tmp_path, warehouse
):
    receipts_zone = LandingZone(spark, tmp_path, "purchases")
    lines_zone = LandingZone(spark, tmp_path, "positions")

    def run_and_get_statuses():
        sales.start_receipt_reconciliation_stream(
            receipts_zone.stream, lines_zone.stream, warehouse
        ).awaitTermination()
        return values(
            sales.receipt_status(warehouse).read(), "status", by=("uid_purchase",)
        )

    receipts_zone.land([{}, {"uid_purchase": "r2"}])
    lines_zone.land([{"amount": 40}, {"uid_purchase": "r3"}])
    assert run_and_get_statuses() == ["unbalanced", "no_lines", "no_receipt"]
    receipts_zone.land([{}, {"uid_purchase": "r3", "amount": None}])
    lines_zone.land(
        [{"amount": 40}, {"position_order": 2, "amount": 60}, {"uid_purchase": "r2"}]
    )
    assert run_and_get_statuses() == ["balanced", "balanced", "void"]
    assert (
        "RocksDB"
        in Path(
            sales.receipt_status(warehouse).path, "_checkpoint", "offsets", "0"
        ).read_text()
    )


def test_stock_rows_are_appended_once_or_quarantined(spark, tmp_path, warehouse):
    daily_lookups = upstream.day_sheets(make_raw_tables(spark, tmp_path / "raw"))
    landing_zone = LandingZone(spark, tmp_path, "leftovers")
    rows = make_stock_series(30, price=[5, 0, 7, None])
    for batch in (rows[1:], rows):
        landing_zone.land(batch)
        stock.start_stock_enrichment_stream(
            landing_zone.stream, daily_lookups, warehouse
        ).awaitTermination()
    enriched_table = stock.get_enriched_stock_table(warehouse)
    assert enriched_table.months() == ["2024-01", "2024-02"]
    assert values(
        read_appended_rows(enriched_table), "price", "currency_rate", "sell_ratio"
    ) == [(5, 450, 0.05), (7, 450, 0.05)]
    assert values(
        read_appended_rows(stock.get_stock_quarantine_table(warehouse)), "oper_day"
    ) == [day(31), day(33)]


def test_next_day_features_include_late_rows_in_date_order(spark, tmp_path, warehouse):
    landing_zone = LandingZone(spark, tmp_path, "leftovers")
    rows = make_stock_series(all_sales_count=list(range(40)))
    for batch in (
        rows[5:38] + rows[39:] + make_stock_series(shop=2, all_sales_count=[None]),
        rows[:6] + rows[37:],
    ):
        landing_zone.land(batch)
        stock.start_next_day_features_stream(
            landing_zone.stream, warehouse
        ).awaitTermination()
    features_df = stock.get_next_day_features_table(warehouse).read()
    columns = (
        f"all_sales_count_{name}"
        for name in ("lag_1", "lag_7", "ma_30", "growth_rate_1")
    )
    assert values(features_df, "last_day", *columns) == [
        (day(39), 39, 33, 24.5, 2.564),
        (day(0), None, None, None, 0),
    ]
    assert list(map(len, values(features_df, "recent"))) == [30, 1]


def test_running_ranges_widen_and_flag_drift(spark, tmp_path, warehouse):
    landing_zone = LandingZone(spark, tmp_path, "leftovers")
    saved_ranges_df = stock.compute_measure_ranges(
        make_raw_df(spark, "leftovers", make_stock_series(price=[100, 0]))
    )

    def ingest_and_get_price_ranges(rows):
        landing_zone.land(rows)
        stock.start_range_drift_stream(
            landing_zone.stream, saved_ranges_df, warehouse
        ).awaitTermination()
        ranges_df = (
            stock.get_running_ranges_table(warehouse)
            .read()
            .filter("column_name = 'price'")
        )
        return values(ranges_df, "saved_max", "running_min", "running_max", "drifted")

    assert ingest_and_get_price_ranges(
        make_stock_series(price=[100, 110, 0]) + [{"shop": 2, "price": 0}]
    ) == [(100, 100, 110, False)]
    assert ingest_and_get_price_ranges([{"price": 111}, {"shop": 2, "price": 3}]) == [
        (100, 100, 111, True),
        (None, 3, 3, None),
    ]


@pytest.mark.parametrize("subgroups", [["mint", "tea"], []])
def test_trend_scores_use_earliest_window_regardless_of_arrival_order(
    spark, tmp_path, warehouse, subgroups
):
    groups_df = make_raw_df(
        spark, "keyword_groups", [{"subgroup": name} for name in subgroups * 2]
    )
    landing_zone = LandingZone(spark, tmp_path, "trend_responses")
    early_window = {"trend_date": day(9)}
    late_window = {"trend_date": day(9), "window_start": day(5)}
    for rows in (
        [{**late_window, "score": 90}],
        [
            {**early_window, "score": 10},
            {**early_window, "keyword": "black", "score": 20},
        ],
        [
            {**late_window, "keyword": "black", "score": 80},
            {**early_window, "score": 10},
        ],
    ):
        landing_zone.land(rows)
        trends.start_trend_scores_stream(
            landing_zone.stream, groups_df, warehouse
        ).awaitTermination()
    actual = values(
        trends.get_trend_scores_table(warehouse).read(),
        "subgroup",
        "window_start",
        "score_count",
        "average_trend",
    )
    assert actual == [(name, day(0), 2, 15) for name in subgroups]
