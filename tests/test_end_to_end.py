"""End-to-end tests for the CLI and the pipeline from raw tables to predictions."""

import json
from dataclasses import replace

import pytest

from shelfcast import cli
from shelfcast.plans.models import receipts_to_forecast_run
from shelfcast.plans.sql import load_statement
from tests.compare import assert_same_rows, run_sql
from tests.rows import make_raw_tables, make_stock_series, values

SALES = "daily_sales_export"
TRENDS = "subgroup_trends_publish"
ENRICH = "enriched_panel_build"


def test_resumed_pipeline_writes_each_row_exactly_once(spark, chain_dir):
    assert_same_rows(
        receipts_to_forecast_run(spark, chain_dir),
        run_sql(load_statement("stored_row_counts"), chain_dir),
    )


def test_cli_runs_stages_from_config_file(spark, tmp_path, warehouse, capsys):
    tables = make_raw_tables(spark, tmp_path / "raw", purchases=[{}], positions=[{}])
    config = {
        "data_dir": tables.folder,
        "warehouse_dir": warehouse.root,
        "sales": {"start": "2024-01-05"},
        "seed": 1,
    }
    (tmp_path / "run.json").write_text(json.dumps(config))
    cli.main(["run", str(tmp_path / "run.json"), "--stop-after", SALES])
    assert values(warehouse.daily_sales.read(), "amount") == [100]
    assert SALES in capsys.readouterr().out


def test_cli_lists_and_runs_queries(spark, tmp_path, capsys):
    cli.main(["list"])
    assert "price_gap_repair: Each stock row's price" in capsys.readouterr().out
    tables = make_raw_tables(
        spark, tmp_path / "raw", leftovers=make_stock_series(price=[3, 0])
    )
    cli.main(
        ["query", "price_gap_repair", tables.folder, "--output", str(tmp_path / "out")]
    )
    assert values(spark.read.parquet(str(tmp_path / "out")), "price") == [3, 3]
