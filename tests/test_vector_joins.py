"""Tests that point-in-time category vectors are joined to rows with few shuffles."""

from datetime import date

from shelfcast.features import CATEGORICAL_INPUTS
from shelfcast.models.embeddings import FINAL_VECTOR_DATE, with_category_vectors
from shelfcast.session import changed_settings
from shelfcast.sources.tables import create_small_df
from tests.test_panel_footprint import (
    NO_AUTO_BROADCAST_CONF,
    count_shuffles_with_column,
)


def test_joins_six_daily_vectors_in_three_shuffles_with_null_keys(spark, capsys):
    days = [date(2024, 3, 1), date(2024, 3, 2), FINAL_VECTOR_DATE]
    vector_keys = [
        (name, value, day)
        for name in CATEGORICAL_INPUTS
        for value in "01"
        for day in days
    ]
    vectors_by_key = {key: [float(i)] for i, key in enumerate(vector_keys)}
    schema = "column_name string, value string, known_on date, vector array<double>"
    vectors_df = create_small_df(
        spark, [(*key, vector) for key, vector in vectors_by_key.items()], schema
    )
    category_exprs = (
        f"string(nullif(pmod(hash(id, '{name}'), 4), 3)) AS {name}"
        for name in CATEGORICAL_INPUTS
    )
    df = spark.range(200).selectExpr(
        "id AS price",
        "date_add(DATE'2024-03-01', int(id % 4)) AS oper_day",
        *category_exprs,
    )
    with changed_settings(spark, NO_AUTO_BROADCAST_CONF):
        joined_df = with_category_vectors(df, vectors_df, days[1])
        assert count_shuffles_with_column("price", joined_df, capsys) == 3
        joined_rows = joined_df.collect()
    assert sorted(row.price for row in joined_rows) == list(range(200))
    for row in joined_rows:
        day = row.oper_day if row.oper_day in days else FINAL_VECTOR_DATE
        assert all(
            row[f"{name}_vector"] == vectors_by_key.get((name, row[name], day))
            for name in CATEGORICAL_INPUTS
        )


def test_small_shop_and_promotion_vector_tables_are_broadcast(
    spark, capsys, monkeypatch
):
    day = date(2024, 3, 1)
    column_name_expr = f"explode(array{CATEGORICAL_INPUTS}) AS column_name"
    vectors_df = spark.range(3).selectExpr(
        column_name_expr, "string(id) AS value", f"DATE'{day}' AS known_on"
    )
    vectors_df = vectors_df.selectExpr(
        "*", "array(double(hash(column_name, value))) AS vector"
    )
    category_exprs = (
        f"string(nullif(pmod(hash(id, '{name}'), 5), 4)) AS {name}"
        for name in CATEGORICAL_INPUTS
    )
    df = spark.range(100).selectExpr(
        "id AS price", f"DATE'{day}' AS oper_day", *category_exprs
    )
    with changed_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": 1}):
        broadcast_join_df = with_category_vectors(df, vectors_df, day)
        assert [
            count_shuffles_with_column(name, broadcast_join_df, capsys)
            for name in ("price", "shop_vector")
        ] == [1, 0]
        monkeypatch.setattr("shelfcast.models.embeddings.MAX_BROADCAST_VECTORS", 2)
        shuffle_join_df = with_category_vectors(df, vectors_df, day)
        assert count_shuffles_with_column("price", shuffle_join_df, capsys) == 3
        assert sorted(broadcast_join_df.collect()) == sorted(shuffle_join_df.collect())
