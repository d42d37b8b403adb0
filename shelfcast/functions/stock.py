"""Row-level demand metrics derived from the stock export."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr

from shelfcast.functions.exact import QUANTITY_PLACES, safe_divide

# Selling more than this fraction of the opening stock indicates a likely stockout.
SOLD_OUT_THRESHOLD = 0.85


def null_if_zero(column: str) -> Column:
    """Replace 0 with null in a price or rate, since the exports use 0 for "unknown"."""
    return expr(f"nullif({column}, 0)")


def is_sell(sales_col: str = "all_sales_count") -> Column:
    """Return the label for the sale classifier: 1 if unscaled sales are above 0, else 0."""
    return expr(f"if({sales_col} > 0, 1, 0)")


def stock_metrics(sold_out_threshold: float = SOLD_OUT_THRESHOLD) -> dict[str, Column]:
    """Return the sale label, sell-through rate, sold-out flag, returns rate and corrected stock columns.

    Sell-through defaults to 1 when there was no stock. It must be computed from the original stock, so apply
    all columns in a single projection: the corrected stock is raised to at least the units sold.
    """
    sell_ratio = (
        f"coalesce({safe_divide('all_sales_count', 'stock', QUANTITY_PLACES)} + 0D, 1D)"
    )
    returns_rate = f"coalesce({safe_divide('all_returns_count', 'all_sales_count', QUANTITY_PLACES)} + 0D, 0D)"
    return {
        "is_sell": is_sell(),
        "sell_ratio": expr(sell_ratio),
        "sold_out": expr(f"int({sell_ratio} > {sold_out_threshold}D)"),
        "returns_rate": expr(returns_rate),
        "stock": expr("double(greatest(stock, all_sales_count))"),
    }
