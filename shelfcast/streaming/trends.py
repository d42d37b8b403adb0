"""Streaming aggregation of search-interest responses."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, count
from pyspark.sql.streaming import StreamingQuery

from shelfcast.operators.trends import expand_to_subgroups
from shelfcast.sources.schemas import (
    BIGINT,
    DATE,
    DOUBLE,
    STRING,
    TREND_RESPONSES,
    schema,
)
from shelfcast.sources.warehouse import Warehouse
from shelfcast.streaming.runtime import start_foreach_batch
from shelfcast.streaming.upserts import UpsertTable

_TREND_SCORES_SCHEMA = schema(
    subgroup=STRING,
    trend_date=DATE,
    window_start=DATE,
    score_count=BIGINT,
    average_trend=DOUBLE,
)


def get_trend_scores_table(warehouse: Warehouse) -> UpsertTable:
    """Return the output table of ``start_trend_scores_stream``: one row per subgroup and day with a response."""
    path = warehouse.stream_path("trend_scores")
    return UpsertTable(
        warehouse.spark,
        path,
        _TREND_SCORES_SCHEMA,
        ("subgroup", "trend_date"),
        lowest_wins=("window_start",),
    )


def start_trend_scores_stream(
    responses_df: DataFrame,
    keyword_groups_df: DataFrame,
    warehouse: Warehouse,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a stream that upserts each subgroup's mean search score per day.

    A response may be split across batches. If several responses cover the same day, the one with the earliest
    ``window_start`` takes precedence, regardless of arrival order.
    """
    response_day_key = ("keywords", "window_start", "trend_date")
    table = get_trend_scores_table(warehouse)
    subgroups_df = keyword_groups_df.select("subgroup", "keywords").distinct()
    responses_table = UpsertTable(
        warehouse.spark,
        f"{table.path}/answers",
        TREND_RESPONSES,
        (*response_day_key, "keyword"),
        day_column="trend_date",
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        affected_df = responses_table.sharing(
            responses_table.upsert(batch_df.distinct(), batch_id), response_day_key
        )
        means_df = affected_df.groupBy(*response_day_key).agg(
            count("score").alias("score_count"), avg("score").alias("average_trend")
        )
        table.upsert(expand_to_subgroups(subgroups_df, means_df), batch_id)

    return start_foreach_batch(
        responses_df, process_batch, table.path, trigger_interval
    )
