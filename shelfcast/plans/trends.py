"""Queries on search interest."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from shelfcast.defaults import DEFAULT_YEAR
from shelfcast.jobs.trends import refresh_trend_history, update_search_interest
from shelfcast.operators.trends import plan_pending_requests
from shelfcast.periods import Period
from shelfcast.sources.tables import RawTables
from shelfcast.sources.warehouse import Warehouse


def trend_request_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pending search-interest requests needed to cover the full year for each keyword string."""
    tables = RawTables(spark, data_dir)
    return plan_pending_requests(
        tables["keyword_groups"], tables["trend_responses"], DEFAULT_YEAR
    )


def trend_history_refresh(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_YEAR
) -> DataFrame:
    """Run an initial refresh and return the stored search-interest history per keyword string and day."""
    tables = RawTables(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    refresh_trend_history(
        tables["keyword_groups"], tables["trend_responses"], warehouse, period
    )
    return warehouse.trend_history.read().drop("run_no")


def trend_history_resume(
    spark: SparkSession, data_dir: str, stopped_at: date = date(2024, 7, 1)
) -> DataFrame:
    """Return the history after a partial refresh (windows starting before ``stopped_at``) and a complete one.

    ``run_no`` identifies the run that wrote each row.
    """
    tables = RawTables(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    groups_df = tables["keyword_groups"]
    responses_df = tables["trend_responses"]
    partial_responses_df = responses_df.filter(
        Period(end=stopped_at).holds("window_start")
    )
    refresh_trend_history(
        groups_df, partial_responses_df, warehouse, fill_unanswered=False
    )
    refresh_trend_history(groups_df, responses_df, warehouse)
    return warehouse.trend_history.read()


def subgroup_trends_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and read back the table of search interest per product subgroup and day."""
    tables = RawTables(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    update_search_interest(tables, warehouse)
    return warehouse.subgroup_trends.read()
