"""Tests for the shuffle and disk footprint of building the panel."""

import re
from functools import partial
from pathlib import Path
from time import monotonic, sleep

from shelfcast.operators.joins import join_daily
from shelfcast.operators.prices import repair_prices
from shelfcast.plans import upstream
from shelfcast.session import changed_settings, run_concurrently
from shelfcast.sources.scratch import materialize
from shelfcast.sources.tables import RawTables

NO_AUTO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": -1}


def count_shuffles_with_column(column, rows, capsys):
    rows.explain("formatted")
    exchange_inputs = re.findall(r"\) Exchange\nInput (.*)", capsys.readouterr().out)
    return sum(
        bool(re.search(rf"\b{column}#", input_columns))
        for input_columns in exchange_inputs
    )


def test_join_daily_matches_left_join_with_null_and_duplicate_keys(spark):
    key_exprs = (
        "nullif(id % 3, 2) AS shop",
        "date_add(DATE'1969-12-01', int(nullif(id % 80, 5))) AS oper_day",
    )
    df = spark.range(300).selectExpr("id", *key_exprs)
    daily_df = spark.range(0, 600, 2).selectExpr(*key_exprs, "id AS figure")
    with changed_settings(spark, NO_AUTO_BROADCAST_CONF):
        actual_df = join_daily(df, daily_df, ["shop"])
        expected_df = df.join(daily_df, ["oper_day", "shop"], "left")
        assert sorted(map(str, actual_df.collect())) == sorted(
            map(str, expected_df.collect())
        )


def test_repair_prices_does_not_shuffle_individual_stock_rows(spark, chain_dir, capsys):
    with changed_settings(spark, NO_AUTO_BROADCAST_CONF):
        assert (
            count_shuffles_with_column(
                "all_sales_amount",
                repair_prices(RawTables(spark, chain_dir)["leftovers"]),
                capsys,
            )
            == 0
        )


def test_prepared_panel_is_shuffled_before_feature_columns_are_added(
    spark, chain_dir, capsys
):
    with changed_settings(spark, NO_AUTO_BROADCAST_CONF):
        prepared_df = upstream.build_prepared_rows(RawTables(spark, chain_dir))
        assert [
            count_shuffles_with_column(name, prepared_df, capsys)
            for name in ("price_level", "sell_ratio")
        ] == [1, 0]


def test_writes_clean_up_shuffle_files_and_restore_session_conf(spark):
    local_dirs = (
        spark._jvm.org.apache.spark.SparkEnv.get().blockManager().getLocalDiskDirs()
    )

    def list_shuffle_files():
        return {
            path
            for local_dir in local_dirs
            for path in Path(local_dir).glob("*/shuffle_*")
        }

    initial_files = list_shuffle_files()
    initial_conf = spark.conf.getAll
    df = spark.range(100).repartition(2, "id")
    materialized_dfs = run_concurrently(spark, [partial(materialize, df, "rows")] * 3)
    deadline = monotonic() + 5
    while list_shuffle_files() - initial_files and monotonic() < deadline:
        sleep(0.1)
    assert not list_shuffle_files() - initial_files
    assert spark.conf.getAll == initial_conf
    assert [materialized_df.count() for materialized_df in materialized_dfs] == [
        100
    ] * 3
