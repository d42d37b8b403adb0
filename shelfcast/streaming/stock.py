"""Streaming jobs over stock rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import inline
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import ArrayType

from shelfcast import keys
from shelfcast.functions.recent import next_row_features
from shelfcast.functions.stock import null_if_zero, stock_metrics
from shelfcast.operators import scaling
from shelfcast.operators.enrich import with_day_signals
from shelfcast.operators.joins import prefilter_by_keys
from shelfcast.operators.series import collect_recent_history
from shelfcast.sources.buckets import BucketedTable
from shelfcast.sources.monthly import MonthPartitionedTable
from shelfcast.sources.schemas import (
    BIGINT,
    BOOLEAN,
    DATE,
    DOUBLE,
    ENRICHED,
    LEFTOVERS,
    STRING,
    select_fields,
    schema,
    fields_of_type,
)
from shelfcast.sources.warehouse import Warehouse
from shelfcast.streaming.runtime import (
    append_batch,
    deduplicate_batch,
    start_foreach_batch,
)
from shelfcast.streaming.upserts import UpsertTable

MONITORED_MEASURES = ("price", "all_sales_count", "all_sales_amount")

_ENRICHED_STOCK_SCHEMA = select_fields(
    ENRICHED,
    *keys.SERIES_DAY_KEY,
    "price",
    "stock",
    "is_sell",
    "sell_ratio",
    "sold_out",
    "returns_rate",
    "holiday",
    "pre_holiday",
    "is_working_day",
    "weekend",
    "currency_rate",
    "temperature",
    "prcp",
)
_SALES_FEATURES = ("lag_1", "lag_7", "ma_7", "ma_30", "growth_rate_1", "growth_rate_7")
_NEXT_DAY_FEATURES_SCHEMA = schema(
    schema(shop=BIGINT, goods_code=STRING, last_day=DATE),
    fields_of_type(DOUBLE, *(f"all_sales_count_{name}" for name in _SALES_FEATURES)),
    recent=ArrayType(select_fields(LEFTOVERS, "oper_day", "all_sales_count")),
)
_RUNNING_RANGES_SCHEMA = schema(
    schema(shop=BIGINT, goods_code_1c=STRING, column_name=STRING),
    fields_of_type(DOUBLE, "saved_min", "saved_max", "running_min", "running_max"),
    drifted=BOOLEAN,
)


def get_enriched_stock_table(warehouse: Warehouse) -> MonthPartitionedTable:
    """Return the table to which ``start_stock_enrichment_stream`` appends valid rows."""
    return MonthPartitionedTable(
        warehouse.spark, warehouse.stream_path("enriched_stock"), _ENRICHED_STOCK_SCHEMA
    )


def get_stock_quarantine_table(warehouse: Warehouse) -> MonthPartitionedTable:
    """Return the table in which ``start_stock_enrichment_stream`` quarantines rows with a null or zero price."""
    return MonthPartitionedTable(
        warehouse.spark, warehouse.stream_path("unpriced_stock"), LEFTOVERS
    )


def start_stock_enrichment_stream(
    stock_df: DataFrame,
    day_signals_df: DataFrame,
    warehouse: Warehouse,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a stream that deduplicates stock rows and appends them with stock metrics and daily signals.

    Rows with a null or zero price are quarantined. Prices are not imputed here, since imputation can depend
    on rows that have not arrived yet.
    """
    dedup_state = UpsertTable(
        warehouse.spark,
        warehouse.stream_path("seen_stock"),
        LEFTOVERS,
        keys.SERIES_DAY_KEY,
        day_column="oper_day",
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_df = deduplicate_batch(batch_df, dedup_state, batch_id)
        has_price = null_if_zero("price").isNotNull()
        enriched_df = with_day_signals(
            new_df.filter(has_price), day_signals_df
        ).withColumns(stock_metrics())
        append_batch(enriched_df, get_enriched_stock_table(warehouse), batch_id)
        append_batch(
            new_df.filter(~has_price), get_stock_quarantine_table(warehouse), batch_id
        )

    return start_foreach_batch(
        stock_df, process_batch, dedup_state.path, trigger_interval
    )


def get_next_day_features_table(warehouse: Warehouse) -> UpsertTable:
    """Return the output table of ``start_next_day_features_stream``: one row per series, with its ``recent`` sales."""
    return UpsertTable(
        warehouse.spark,
        warehouse.stream_path("next_day_features"),
        _NEXT_DAY_FEATURES_SCHEMA,
        keys.SERIES_KEY,
    )


def start_next_day_features_stream(
    stock_df: DataFrame, warehouse: Warehouse, trigger_interval: str | None = None
) -> StreamingQuery:
    """Start a stream that upserts the sales lags, moving averages and growth rates for each series' next row.

    The only state is each series' most recent rows, stored in the output table. Late rows are merged into that
    history and duplicates are dropped. Rows older than the retained history do not affect the features.
    """
    table = get_next_day_features_table(warehouse)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        state_df = table.sharing(batch_df, keys.SERIES_KEY, before_batch=batch_id)
        merged_df = batch_df.unionByName(
            state_df.select(*keys.SERIES_KEY, inline("recent"))
        ).distinct()
        history_df = collect_recent_history(merged_df, ["all_sales_count"])
        table.upsert(
            history_df.withColumns(next_row_features(["all_sales_count"])), batch_id
        )

    return start_foreach_batch(
        stock_df.select(*keys.SERIES_DAY_KEY, "all_sales_count"),
        process_batch,
        table.path,
        trigger_interval,
    )


def compute_measure_ranges(stock_df: DataFrame) -> DataFrame:
    """Compute the min and max of each monitored measure per shop and product, ignoring nulls and zero prices."""
    return scaling.fit_ranges(
        stock_df.withColumn("price", null_if_zero("price")), MONITORED_MEASURES
    )


def get_running_ranges_table(warehouse: Warehouse) -> UpsertTable:
    """Return the output table of ``start_range_drift_stream``: one row per shop, product and measure with a value."""
    key = (*keys.SHOP_PRODUCT_KEY, "column_name")
    return UpsertTable(
        warehouse.spark,
        warehouse.stream_path("running_ranges"),
        _RUNNING_RANGES_SCHEMA,
        key,
    )


def start_range_drift_stream(
    stock_df: DataFrame,
    saved_ranges_df: DataFrame,
    warehouse: Warehouse,
    threshold: float = scaling.DRIFT_THRESHOLD,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a stream that upserts running ranges and flags drift from the saved ``compute_measure_ranges`` output.

    The saved ranges are never modified. They are copied once into a bucketed table, and each batch reads only the
    buckets of its products. Duplicates cannot change a min or max, so the state is one row per product.
    """
    table = get_running_ranges_table(warehouse)
    saved_table = BucketedTable.scratch(saved_ranges_df, keys.SHOP_PRODUCT_KEY)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Persist the batch, otherwise every action on it would reload the streaming state.
        row_count = batch_df.persist().count()
        try:
            baseline_df = prefilter_by_keys(
                saved_table.buckets_of(batch_df),
                batch_df,
                keys.SHOP_PRODUCT_KEY,
                row_count,
            )
            table.upsert(
                scaling.compare_ranges(
                    baseline_df, batch_df, threshold, MONITORED_MEASURES
                ),
                batch_id,
            )
        finally:
            batch_df.unpersist()

    return start_foreach_batch(
        compute_measure_ranges(stock_df), process_batch, table.path, trigger_interval
    )
