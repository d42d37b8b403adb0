"""Target encoding for tree models, using ordered target statistics (Prokhorenkova et al., 2018).

A category value's *lift* is how far the mean label of its rows exceeds that of all rows on the same days. One split
on lift separates strong products from weak ones at any catalogue size, whereas a split on a category code only
follows alphabetical order. Each training row gets the lift computed from earlier days, which prevents target leakage.

Rows are pre-aggregated by value and day before the shuffle, so a dominant value does not become a hot key, and each
window partition has at most one row per day.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    concat,
    count,
    expr,
    max_by,
    zeroifnull,
)

from shelfcast.functions import exact
from shelfcast.operators.vocabulary import (
    MAX_BROADCAST_ENTRIES,
    unpivot_categories,
    get_broadcastable_columns,
)
from shelfcast.sources.scratch import materialize

_CATEGORY_KEY = ("column_name", "value")

# Round lifts so that trees do not split on floating-point noise around 0.
_LIFT_DECIMALS = 9


def compute_daily_lifts(
    rows: DataFrame, columns: Sequence[str], label: str, prior_rows: int
) -> DataFrame:
    """Compute ``lift`` (earlier days only) and ``lift_after`` (including the day) per category value and observed day.

    Args:
        prior_rows: Smoothing strength, as a pseudo-count of zero-lift rows. Shrinks the lift of rare values toward 0.
    """
    labelled_df = unpivot_categories(
        rows.dropna(subset=label), columns, "oper_day", label
    )
    agg_exprs = count("*").alias("row_count"), expr(
        exact.total(label, exact.QUANTITY_PLACES)
    ).alias("total")
    totals_df = materialize(
        labelled_df.groupBy(*_CATEGORY_KEY, "oper_day").agg(*agg_exprs), "label-totals"
    )
    daily_means_df = totals_df.groupBy("column_name", "oper_day").agg(
        expr("sum(total) / sum(row_count) AS usual")
    )

    def cumulative_lift(frame_end: int) -> Column:
        window = (
            Window.partitionBy(*_CATEGORY_KEY)
            .orderBy("oper_day")
            .rowsBetween(Window.unboundedPreceding, frame_end)
        )
        excess = F.sum(expr("total - row_count * usual")).over(window)
        row_count = F.sum("row_count").over(window)
        return F.round(zeroifnull(excess / (row_count + prior_rows)), _LIFT_DECIMALS)

    # Safe to broadcast: ``daily_means_df`` has one row per date and column.
    joined_df = totals_df.join(broadcast(daily_means_df), ["column_name", "oper_day"])
    return joined_df.select(
        *_CATEGORY_KEY,
        "oper_day",
        cumulative_lift(-1).alias("lift"),
        cumulative_lift(0).alias("lift_after"),
    )


def get_final_lifts(daily_lifts_df: DataFrame) -> DataFrame:
    """Return each value's ``lift`` after its last day in the ``compute_daily_lifts`` output, for scoring later days."""
    return daily_lifts_df.groupBy(*_CATEGORY_KEY).agg(
        max_by("lift_after", "oper_day").alias("lift")
    )


def with_lifts(
    rows: DataFrame, lifts_df: DataFrame, columns: Sequence[str], *extra_join_keys: str
) -> DataFrame:
    """Append the lift of each categorical column's value to ``numbers``, using 0 for null or unseen values."""
    joined_df = rows
    broadcast_cols = get_broadcastable_columns(lifts_df, columns, MAX_BROADCAST_ENTRIES)
    for name in columns:
        lookup_df = lifts_df.filter(f"column_name = '{name}'").selectExpr(
            "value AS _value", *extra_join_keys, f"lift AS {name}_lift"
        )
        lookup_df = broadcast(lookup_df) if name in broadcast_cols else lookup_df
        joined_df = joined_df.withColumn("_value", col(name).cast("string")).join(
            lookup_df, ["_value", *extra_join_keys], "left"
        )
    lift_array = array(*(zeroifnull(f"{name}_lift") for name in columns))
    return joined_df.withColumn("numbers", concat("numbers", lift_array)).select(
        *rows.columns
    )
