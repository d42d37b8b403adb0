"""Tests that the sums used to fit category vectors are aggregated over co-partitioned rows."""

import numpy as np

from shelfcast.features import CATEGORICAL_INPUTS
from shelfcast.models.embeddings import FINAL_VECTOR_DATE, fit_category_vectors
from shelfcast.models.inputs import MODEL_COLUMNS
from tests.test_panel_footprint import count_shuffles_with_column


def test_fitting_category_vectors_shuffles_only_required_columns(spark, capsys):
    expr_overrides = {name: "string(nullif(id % 3, 2))" for name in CATEGORICAL_INPUTS}
    expr_overrides |= {
        "oper_day": "date_add(DATE'2024-03-01', int(id % 5))",
        "is_sell": "id % 2",
    }
    column_exprs = (
        f"{expr_overrides.get(name, f'pmod(hash(id, {name!r}), 9)')} AS {name}"
        for name in MODEL_COLUMNS
    )
    vectors_df = fit_category_vectors(spark.range(90).selectExpr(*column_exprs))
    assert [
        count_shuffles_with_column(name, vectors_df, capsys)
        for name in ("price_ma_30", "price_lag_7")
    ] == [1, 0]
    final_rows = [
        row for row in vectors_df.collect() if row.known_on == FINAL_VECTOR_DATE
    ]
    assert [row.row_count for row in final_rows] == [30] * 2 * len(CATEGORICAL_INPUTS)
    for value in "01":
        first_vector, *other_vectors = (
            row.vector for row in final_rows if row.value == value
        )
        assert np.any(first_vector) and np.allclose(other_vectors, first_vector)
