"""Tests that optimized joins minimize shuffles of large tables and return the same rows as plain joins."""

import re
from datetime import date
from pathlib import Path

from pyspark.sql import DataFrameWriter

from shelfcast.jobs.sales import join_line_promotions, resolve_sales_lines
from shelfcast.operators import baskets, sales
from shelfcast.operators.joins import bring_daily
from shelfcast.operators.prices import repair_prices
from shelfcast.periods import Period
from shelfcast.plans import upstream
from shelfcast.session import changed_settings
from shelfcast.sources.monthly import MonthPartitionedTable
from shelfcast.sources.tables import RawTables
from tests.compare import assert_same_rows
from tests.rows import values
from tests.test_panel_footprint import (
    NO_AUTO_BROADCAST_CONF,
    count_shuffles_with_column,
)


def test_receipt_and_promotion_joins_do_not_shuffle_individual_lines(
    spark, chain_dir, capsys
):
    assert (
        count_shuffles_with_column(
            "discount_value", join_line_promotions(RawTables(spark, chain_dir)), capsys
        )
        == 0
    )


def test_lines_with_large_position_order_keep_their_promotions(
    spark, chain_dir, tmp_path
):
    source_tables = RawTables(spark, chain_dir)
    overridden_names = ("positions", "loy_discount_position")
    tables = RawTables(spark, chain_dir, dict.fromkeys(overridden_names, str(tmp_path)))
    for name in overridden_names:
        df = source_tables[name]
        small_offset_df = df.withColumn("position_order", df.position_order + 998)
        large_offset_df = df.withColumn("position_order", df.position_order + 5000)
        df.union(small_offset_df).union(large_offset_df).write.parquet(
            tables.path(name)
        )
    promotions_df = sales.get_line_promotions(
        tables["loy_transactions"], tables["loy_discount_position"], Period()
    )
    actual_df = join_line_promotions(tables, Period())
    expected_df = sales.with_promotions(
        resolve_sales_lines(tables, Period()), promotions_df
    )
    assert actual_df.filter("position_order > 999 AND action_type IS NOT NULL").count()
    assert_same_rows(actual_df, expected_df.select(*actual_df.columns))


def test_signal_joins_do_not_shuffle_stock_rows(spark, chain_dir, trained, capsys):
    tables = RawTables(spark, chain_dir)
    with changed_settings(spark, NO_AUTO_BROADCAST_CONF):
        panels = (
            upstream.build_enriched_rows(tables),
            upstream.build_prepared_rows(tables),
            upstream.prepare_from_enriched(trained.enriched),
        )
        assert [
            count_shuffles_with_column("all_sales_amount", df, capsys) for df in panels
        ] == [0, 1, 1]
        assert (
            count_shuffles_with_column(
                "offered", baskets.compute_shop_baskets(trained.enriched), capsys
            )
            == 0
        )


def test_daily_join_matches_left_join_with_nulls_and_duplicates(spark):
    key_exprs = (
        "nullif(id % 3, 2) AS subgroup",
        "date_add(DATE'1969-12-01', int(nullif(id % 80, 5))) AS oper_day",
    )
    df = spark.range(600).selectExpr("id % 4 AS shop", *key_exprs)
    daily_df = (
        spark.range(240)
        .filter("id % 7 > 0")
        .selectExpr(*key_exprs, "nullif(id, 9) AS figure")
    )
    actual_df = bring_daily(df, daily_df, ["subgroup"], home=["shop"], listed=df)
    expected_df = df.join(daily_df, ["oper_day", "subgroup"], "left").select(
        *actual_df.columns
    )
    assert sorted(map(str, actual_df.collect())) == sorted(
        map(str, expected_df.collect())
    )


def test_missing_prices_are_filled_across_date_gaps_and_goods_codes(spark):
    stock_df = spark.range(300).selectExpr(
        "1 AS shop",
        "'P' AS goods_code_1c",
        "string(id DIV 150) AS goods_code",
        "date_add(DATE'2024-01-01', int(id % 150)) AS oper_day",
        "if(id IN (40, 120, 260), id, 0) AS price",
    )
    repaired_df = repair_prices(stock_df)
    period = Period(date(2024, 3, 5), date(2024, 5, 9))
    assert values(repaired_df, "price") == [40] * 120 + [120] * 140 + [260] * 40
    assert_same_rows(
        repair_prices(stock_df, period), repaired_df.filter(period.holds())
    )


def test_full_year_write_uses_concurrent_writers_to_avoid_sorting_by_month(
    spark, tmp_path, monkeypatch
):
    conf_key = "spark.sql.maxConcurrentOutputFileWriters"
    writer_limits = []
    monkeypatch.setattr(
        DataFrameWriter,
        "parquet",
        lambda *args, **kwargs: writer_limits.append(int(spark.conf.get(conf_key))),
    )
    df = spark.range(366).selectExpr("date_add(DATE'2024-01-01', int(id)) AS oper_day")
    MonthPartitionedTable(spark, str(tmp_path), df.schema).write_months(df)
    assert writer_limits[0] > 12 and spark.conf.get(conf_key, None) is None
