"""Tests that micro-batches and monthly runs read only the files they need and never shuffle a full stored table."""

import re
from pathlib import Path

import pytest

from shelfcast import keys
from shelfcast.defaults import HOLDOUT
from shelfcast.errors import NotStoredError
from shelfcast.jobs import models as jobs
from shelfcast.operators import scaling
from shelfcast.plans import upstream
from shelfcast.session import changed_settings
from shelfcast.sources.buckets import BucketedTable
from shelfcast.sources.scratch import materialize
from shelfcast.streaming import sales, stock
from shelfcast.streaming.upserts import UpsertTable
from tests.compare import assert_same_rows
from tests.rows import make_raw_df, make_raw_tables, values
from tests.test_streaming import LandingZone


@pytest.fixture(autouse=True)
def nothing_is_small(spark):
    with changed_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        yield


def test_lookup_reads_only_buckets_matching_its_keys(spark, tmp_path):
    df = spark.range(2000).selectExpr(
        "id % 40 AS shop", "string(id DIV 40) AS goods_code_1c", "id AS value"
    )
    table = BucketedTable(
        spark,
        str(tmp_path / "it's a table"),
        df.schema,
        keys.SHOP_PRODUCT_KEY,
        bucket_rows=50,
    )
    with pytest.raises(NotStoredError, match="no complete table"):
        table.read()
    table.write(df)
    assert table.bucket_count() == len(table.read().inputFiles()) >= 40
    assert_same_rows(table.read(), df)

    lookup_keys_df = df.filter("value IN (7, 1234)").selectExpr(
        "int(shop) AS shop", "goods_code_1c"
    )
    pruned_df = table.buckets_of(lookup_keys_df)
    assert len(pruned_df.inputFiles()) <= 2 and {7, 1234} <= set(
        values(pruned_df, "value")
    )
    assert table.buckets_of(lookup_keys_df.filter("false")).isEmpty()
    assert not [
        entry
        for entry in spark.catalog.listTables()
        if entry.name.startswith("buckets_")
    ]


def test_normalize_shuffles_input_rows_but_not_saved_ranges(warehouse, trained, capsys):
    prepared_df = materialize(
        upstream.prepare_from_enriched(trained.enriched), "prepared"
    )
    ranges_df = scaling.fit_ranges(prepared_df.filter("shop = 1"))
    warehouse.ranges.save(ranges_df)
    normalized_df = scaling.normalize(prepared_df, warehouse.ranges.read())
    normalized_df.explain()
    plan = capsys.readouterr().out
    assert (
        "SortMergeJoin" in plan
        and plan.count("Exchange") == 1
        and "Bucketed: true" in plan
    )
    assert_same_rows(normalized_df, scaling.normalize(prepared_df, ranges_df))


def test_small_batch_scoring_prunes_buckets_and_prefilters_before_shuffle(
    trained, capsys
):
    batch_df = materialize(
        trained.rows.filter(HOLDOUT.holds()).filter("shop = 1 AND goods_code = '001'"),
        "few",
    )
    pruned_forecaster = jobs.load_forecaster(trained.warehouse).narrowed_to(batch_df)
    assert (
        sum(
            "/ranges/" in path for path in pruned_forecaster.encoder.ranges.inputFiles()
        )
        == 1
    )
    assert pruned_forecaster.encoder.ranges.count() == 1
    pruned_forecaster.predict(batch_df).explain()
    plan = capsys.readouterr().out
    prefiltered_scans = re.findall(
        r"BroadcastHashJoin.*LeftSemi.*\n(?:.*(?:Filter|Project).*\n)*?.*FileScan", plan
    )
    assert len(prefiltered_scans) == plan.count("SortMergeJoin") == 7
    assert_same_rows(
        pruned_forecaster.predict(batch_df), trained.forecaster.predict(batch_df)
    )


def test_streams_read_one_bucket_per_static_table_for_single_key(
    spark, tmp_path, warehouse, monkeypatch
):
    def spy_buckets_of(table, rows):
        pruned_df = original_buckets_of(table, rows)
        bucket_reads.append(
            (len(pruned_df.inputFiles()), len(table.read().inputFiles()) > 1)
        )
        return pruned_df

    original_buckets_of = BucketedTable.buckets_of
    bucket_reads = []
    monkeypatch.setattr(BucketedTable, "buckets_of", spy_buckets_of)
    monkeypatch.setattr(sales, "_BUCKET_RECEIPTS", 20)
    tables = make_raw_tables(
        spark,
        tmp_path / "raw",
        purchases=[{"uid_purchase": f"r{n}"} for n in range(200)],
        loy_transactions=[{}],
        loy_discount_position=[{"action_type": "SALE"}],
    )
    lines_zone = LandingZone(spark, tmp_path, "positions")
    stock_zone = LandingZone(spark, tmp_path, "leftovers")
    lines_zone.land([{}])
    sales.start_daily_sales_stream(
        lines_zone.stream, tables, warehouse
    ).awaitTermination()
    assert bucket_reads == [(1, True)] * 2 and values(
        warehouse.daily_sales.read(), "action_type"
    ) == ["SALE"]

    saved_ranges_df = stock.compute_measure_ranges(
        make_raw_df(spark, "leftovers", [{"shop": n, "price": n} for n in range(200)])
    )
    stock_zone.land([{"shop": 77}])
    stock.start_range_drift_stream(
        stock_zone.stream, saved_ranges_df, warehouse
    ).awaitTermination()
    assert [file_count for file_count, _ in bucket_reads[2:]] == [1]
    assert values(
        stock.get_running_ranges_table(warehouse)
        .read()
        .filter("column_name = 'price'"),
        "saved_max",
    ) == [77]


def test_bucketed_upsert_table_reads_only_buckets_matching_keys(spark, tmp_path):
    def make_df(start, end, value):
        return spark.range(start, end).selectExpr(
            "string(id) AS key", f"{value} AS value"
        )

    table = UpsertTable(
        spark,
        str(tmp_path),
        make_df(0, 0, 0).schema,
        ("key",),
        compact_every=3,
        n_buckets=4,
    )
    assert (
        table.upsert(make_df(0, 0, 0), 0).isEmpty()
        and table.sharing(make_df(7, 8, 0), ["key"]).isEmpty()
    )
    for batch_id in (1, 2, 3):
        assert (
            table.upsert(make_df(0, 60 // batch_id, batch_id), batch_id).count()
            == 60 // batch_id
        )
    assert_same_rows(
        table.read(),
        make_df(0, 20, 3).union(make_df(20, 30, 2)).union(make_df(30, 60, 1)),
    )
    (target_bucket,) = {
        row.bucket
        for row in spark.read.parquet(str(tmp_path)).filter("key = '25'").collect()
    }
    for path in tmp_path.rglob("part-*"):
        if path.parent.name != f"bucket={target_bucket}":
            # Deliberately corrupt the other buckets so that reading them fails the test.
            path.write_text("must not be opened")
    assert values(table.sharing(make_df(25, 26, 0), ["key"]), "value") == [2]
