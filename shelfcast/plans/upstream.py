"""Upstream stage outputs, computed directly from the raw tables as inputs for downstream queries."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial
from typing import Any

from pyspark.sql import DataFrame

from shelfcast import features, keys
from shelfcast.defaults import DEFAULT_YEAR
from shelfcast.jobs.datasets import write_training_shards
from shelfcast.jobs.sales import join_line_promotions, join_line_promotions_for_days
from shelfcast.jobs.scaling import build_normalized_features
from shelfcast.operators import baskets, sales, scaling, sheets, trends
from shelfcast.operators.enrich import enrich_panel
from shelfcast.operators.joins import with_date_bucket
from shelfcast.operators.prepare import prepare_features, with_day_inflation
from shelfcast.operators.prices import (
    PAIR_BUCKET_KEY,
    repair_prices,
    repair_prices_by_bucket,
)
from shelfcast.periods import ALL_TIME, Period
from shelfcast.sources import schemas
from shelfcast.sources.buckets import estimate_bucket_count, materialize_by
from shelfcast.sources.scratch import materialize
from shelfcast.sources.tables import RawTables, conform_to_schema
from shelfcast.sources.warehouse import Warehouse


def day_sheets(tables: RawTables) -> DataFrame:
    """Return the cleaned currency, weather and holiday sheets, each with one row per date."""
    return sheets.clean_sheets(tables["day_sheets"])


def daily_sales(tables: RawTables) -> DataFrame:
    """Aggregate POS sales by day, shop and product."""
    return sales.daily_sales(join_line_promotions(tables))


def subgroup_trends(tables: RawTables) -> DataFrame:
    """Compute search interest per subgroup and day."""
    history_df = trends.compute_daily_interest(
        tables["keyword_groups"], tables["trend_responses"], DEFAULT_YEAR
    )
    return trends.join_interest_to_subgroups(tables["keyword_groups"], history_df)


def build_repaired_prices(
    tables: RawTables, *columns: str, period: Period = ALL_TIME
) -> DataFrame:
    """Return the stock rows of priced products with their repaired price, product codes and any extra ``columns``."""
    return repair_prices(
        tables["leftovers"].select(
            *keys.SERIES_DAY_KEY, "goods_code_1c", "price", *columns
        ),
        period,
    )


def build_offers(tables: RawTables, period: Period = ALL_TIME) -> DataFrame:
    """Return the candidates for the low-price basket: each stock row's subgroup and repaired price."""
    repaired_df = build_repaired_prices(tables, "subgroup", period=period)
    return repaired_df.selectExpr(
        *keys.SERIES_DAY_KEY, "subgroup", "double(price) AS price"
    )


def build_enriched_rows(tables: RawTables, period: Period = ALL_TIME) -> DataFrame:
    """Build the enriched panel for a period."""
    return _enrich_repaired_rows(
        tables, repair_prices_by_bucket(tables["leftovers"], period), period
    )


def _enrich_repaired_rows(
    tables: RawTables, repaired_df: DataFrame, period: Period, **enrich_kwargs: Any
) -> DataFrame:
    """Enrich stock rows with co-partitioned POS sales. Lines are sorted before the shuffle to compress better."""
    lines_df = with_date_bucket(join_line_promotions_for_days(tables, period))
    lines_df = lines_df.sortWithinPartitions(
        "goods_code_1c", "shop", "oper_day"
    ).repartition(*PAIR_BUCKET_KEY)
    panel_df = enrich_panel(
        repaired_df,
        sheets=day_sheets(tables),
        new_items=tables["new_items"],
        subgroup_trends=subgroup_trends(tables),
        daily_sales=sales.daily_sales(lines_df),
        **enrich_kwargs,
    )
    inflation_fields = [
        field for field in panel_df.schema if field.name == "day_inflation"
    ]
    return conform_to_schema(
        panel_df, schemas.schema(schemas.ENRICHED, inflation_fields)
    )


def materialize_enriched_rows(
    tables: RawTables, period: Period = ALL_TIME
) -> DataFrame:
    """Materialize ``build_enriched_rows`` to a scratch table, for callers that read the result more than once."""
    return materialize(build_enriched_rows(tables, period), "enriched")


def prepare_from_enriched(
    enriched_df: DataFrame, period: Period = ALL_TIME
) -> DataFrame:
    """Build the prepared panel for a period from materialized enriched rows that include all earlier days."""
    baskets_df = materialize(baskets.compute_shop_baskets(enriched_df), "baskets")
    return conform_to_schema(
        prepare_features(enriched_df, baskets_df, period), schemas.PREPARED
    )


def build_prepared_rows(tables: RawTables, period: Period = ALL_TIME) -> DataFrame:
    """Build the prepared panel for a period, using all earlier days as history.

    The stock rows are shuffled twice: once by product (shared by the baskets and the panel) and once by series.
    """
    history_period = Period(end=period.end)
    repaired_df = repair_prices_by_bucket(tables["leftovers"], history_period)
    baskets_df = baskets.compute_shop_baskets(
        repaired_df.selectExpr(
            *keys.SERIES_DAY_KEY, "subgroup", "double(price) AS price"
        )
    )
    add_inflation = partial(with_day_inflation, baskets=baskets_df, period=period)
    enriched_df = _enrich_repaired_rows(
        tables,
        repaired_df,
        history_period,
        partition_by=keys.SERIES_KEY,
        further_signals=[add_inflation],
    )
    return conform_to_schema(
        prepare_features(enriched_df, None, period), schemas.PREPARED
    )


def build_prepared_warehouse(tables: RawTables) -> Warehouse:
    """Create a scratch warehouse containing the prepared panel."""
    warehouse = Warehouse.scratch(tables.spark)
    warehouse.prepared.replace(build_prepared_rows(tables))
    return warehouse


def build_normalized_rows(
    tables: RawTables, columns: Sequence[str], period: Period = ALL_TIME
) -> DataFrame:
    """Return the keys and ``columns`` of the normalized panel for a period, with scaling ranges fitted on all days."""
    output_cols = list(
        dict.fromkeys((*keys.SERIES_DAY_KEY, *keys.SHOP_PRODUCT_KEY, *columns))
    )
    scaled_cols = [name for name in output_cols if name in features.SCALED_COLUMNS]
    prepared_df = build_prepared_rows(tables, ALL_TIME if scaled_cols else period)
    prepared_df = prepared_df.select(
        *(name for name in output_cols if name in prepared_df.columns)
    )
    if not scaled_cols:
        return scaling.with_encoded_dates(materialize(prepared_df, "prepared")).select(
            *output_cols
        )
    prepared_df = materialize_by(
        prepared_df,
        "prepared",
        keys.SHOP_PRODUCT_KEY,
        estimate_bucket_count(tables["leftovers"].filter(period.holds())),
    )
    ranges_df = materialize(scaling.fit_ranges(prepared_df, scaled_cols), "ranges")
    return scaling.normalize(prepared_df.filter(period.holds()), ranges_df).select(
        *output_cols
    )


def build_normalized_warehouse(tables: RawTables, period: Period) -> Warehouse:
    """Create a scratch warehouse containing the normalized panel for a period."""
    warehouse = Warehouse.scratch(tables.spark)
    warehouse.normalized.replace(
        build_normalized_rows(tables, schemas.NORMALIZED.names, period), period
    )
    return warehouse


def build_sharded_warehouse(tables: RawTables, period: Period) -> Warehouse:
    """Create a scratch warehouse with the prepared panel, scaling ranges, normalized period and training shards."""
    warehouse = build_prepared_warehouse(tables)
    build_normalized_features(warehouse, period)
    write_training_shards(warehouse)
    return warehouse
