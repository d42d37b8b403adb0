"""Fixtures shared by all tests."""

from __future__ import annotations

import os
from pathlib import Path
from types import SimpleNamespace

import pytest

from shelfcast.jobs.models import SplitConfig, stage_model_rows, train_demand_models
from shelfcast.plans import upstream
from shelfcast.session import get_session
from shelfcast.sources.tables import RawTables
from shelfcast.sources.warehouse import Warehouse
from tests.small_chain import write_small_chain


@pytest.fixture(scope="session")
def spark():
    session = get_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the path of the smallest shared sample dataset."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.001", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture(scope="session")
def chain_dir(tmp_path_factory) -> str:
    """Write raw tables for a small synthetic retail chain with a known demand signal and data quality issues."""
    return write_small_chain(tmp_path_factory.mktemp("chain"))


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture(scope="session")
def trained(spark, chain_dir) -> SimpleNamespace:
    """Return the synthetic chain's enriched and model rows, the trained demand models, and their warehouse."""
    enriched_df = upstream.materialize_enriched_rows(RawTables(spark, chain_dir))
    model_rows = stage_model_rows(
        upstream.prepare_from_enriched(enriched_df), SplitConfig().span()
    )
    scratch_warehouse = Warehouse.scratch(spark)
    forecaster = train_demand_models(scratch_warehouse, model_rows)
    return SimpleNamespace(
        enriched=enriched_df,
        rows=model_rows,
        forecaster=forecaster,
        warehouse=scratch_warehouse,
    )
