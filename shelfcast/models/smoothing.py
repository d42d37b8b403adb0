"""Exponential smoothing, with the method and smoothing weights selected per series.

``level`` smooths sales directly, which suits steady demand. ``two_part`` smooths the probability and the size of a
sale separately (Teunter, Syntetos and Babai, 2011), which suits intermittent demand.

Each series is aggregated into a single row, whose size is bounded by the number of days. A task then makes one
vectorized pass over time for all its series and candidates, so there is one shuffle regardless of the candidate count.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_max, arrow_udf, expr

from shelfcast import keys
from shelfcast.shipping import ship_package

SMOOTHING_WEIGHTS = (0.05, 0.1, 0.2, 0.3, 0.5)

# Errors within this tolerance of the minimum, relative to 1 + the minimum, count as a tie.
_TIE_TOLERANCE = 1e-9
_BEST_FIT_SCHEMA = "method string, alpha double, beta double, fit_mse double, test_mse double, next_units double"


def _predict_candidates(
    level: np.ndarray, probability: np.ndarray, size: np.ndarray
) -> np.ndarray:
    """Return each series' forecast for every candidate, in tie-break order, given its states under each weight."""
    return np.hstack(
        [level, (probability[:, :, None] * size[:, None, :]).reshape(len(level), -1)]
    )


def _select_best_candidates(
    weights: np.ndarray, sales: pa.Array, fit_rows: pa.Array
) -> pa.Array:
    """Select the best candidate for each sales series on its first ``fit_rows`` values, and test it on the rest."""
    values = sales.flatten().to_numpy()
    lengths = sales.value_lengths().to_numpy()
    fit_rows = fit_rows.to_numpy()
    offsets = np.cumsum(lengths) - lengths
    n_weights = len(weights)
    level, probability, size = np.zeros((3, len(sales), n_weights))
    squared_errors = np.zeros((2, len(sales), n_weights + n_weights * n_weights))
    for step in range(lengths.max()):
        active = np.flatnonzero(lengths > step)
        actual = values[offsets[active] + step, None]
        if step:
            is_test = (step >= fit_rows[active]).astype(int)
            squared_errors[is_test, active] += (
                _predict_candidates(level[active], probability[active], size[active])
                - actual
            ) ** 2
        # Initialize each state to its first observation by using a weight of 1.
        weight = weights if step else 1
        size_weight = np.where(size[active] > 0, weights, 1) * (actual > 0)
        level[active] = weight * actual + (1 - weight) * level[active]
        probability[active] = weight * (actual > 0) + (1 - weight) * probability[active]
        size[active] = size_weight * actual + (1 - size_weight) * size[active]

    counts = np.stack([np.maximum(fit_rows - 1, 0), lengths - np.maximum(fit_rows, 1)])
    fit_mse, test_mse = squared_errors / np.maximum(counts, 1)[:, :, None]
    min_mse = fit_mse.min(axis=1, keepdims=True)
    best_idx = (fit_mse - min_mse <= _TIE_TOLERANCE * (1 + min_mse)).argmax(axis=1)
    best_coords = (np.arange(len(sales)), best_idx)
    is_level = best_idx < n_weights
    fields = {
        "method": pa.array(np.where(is_level, "level", "two_part")),
        "alpha": pa.array(np.append(weights, weights.repeat(n_weights))[best_idx]),
        "beta": pa.array(weights[best_idx % n_weights], mask=is_level),
        "fit_mse": pa.array(fit_mse[best_coords], mask=counts[0] == 0),
        "test_mse": pa.array(test_mse[best_coords], mask=counts[1] == 0),
        "next_units": pa.array(
            _predict_candidates(level, probability, size)[best_coords]
        ),
    }
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def fit_smoothing(
    stock_df: DataFrame,
    first_test_day: date,
    weights: Sequence[float] = SMOOTHING_WEIGHTS,
) -> DataFrame:
    """Return each series' best ``method``, ``alpha`` and ``beta``, its errors, and a ``next_units`` forecast.

    Duplicate stock rows count once, rows with null sales are dropped, and negative sales are clipped to 0. ``alpha``
    smooths the level or the probability of a sale, and ``beta`` the size of a sale. Every row except a series' first
    gets a one-step-ahead forecast, and ``next_units`` is the forecast for the step after ``last_day``.

    ``fit_mse`` is the mean squared error before ``first_test_day`` and ``test_mse`` from that day on; each is null if
    it covers no rows. The lowest ``fit_mse`` is selected, with ties broken in favor of ``level``, then lower weights.
    """
    if not weights or not 0 < min(weights) <= max(weights) <= 1:
        raise ValueError(f"smoothing needs weights above 0 and up to 1, got {weights}")
    ship_package(stock_df.sparkSession)
    select_best = partial(_select_best_candidates, np.unique(np.array(weights, float)))

    @arrow_udf(_BEST_FIT_SCHEMA)
    def select_best_udf(sales: pa.Array, fit_rows: pa.Array) -> pa.Array:
        return select_best(sales, fit_rows)

    # collect_set deduplicates before the shuffle.
    daily_sales = expr(
        "sort_array(collect_set(struct(oper_day, double(greatest(all_sales_count, 0)) AS sales))) AS days"
    )
    series_df = (
        stock_df.filter("all_sales_count IS NOT NULL")
        .groupBy(*keys.SERIES_KEY)
        .agg(daily_sales)
    )
    fit_rows = F.size(F.filter("days.oper_day", lambda day: day < first_test_day))
    last_day = array_max("days.oper_day").alias("last_day")
    best_fit_df = series_df.select(
        *keys.SERIES_KEY,
        last_day,
        select_best_udf("days.sales", fit_rows).alias("choice"),
    )
    return best_fit_df.select(*keys.SERIES_KEY, "last_day", "choice.*")
