"""Tests that batches with too many keys to broadcast skip the semi-join prefilter on lookup tables."""

import pytest

from shelfcast.features import CATEGORICAL_INPUTS
from shelfcast.models.inputs import Encoder
from shelfcast.models.stages import CategoryIndexerModel
from shelfcast.operators import joins
from shelfcast.periods import ALL_TIME
from shelfcast.sources import schemas
from shelfcast.sources.tables import create_empty_df
from shelfcast.streaming.sales import resolve_batch


@pytest.fixture(autouse=True)
def ten_keys_are_many(monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_KEYS", 10)


def has_semi_join(rows, capsys):
    rows.explain()
    return "LeftSemi" in capsys.readouterr().out


def test_category_indexer_skips_prefilter_for_large_batch(spark, capsys):
    codes_df = spark.range(20).selectExpr(
        "'shop' AS column_name", "string(id) AS value", "int(id) AS code"
    )
    batch_df = spark.range(15).selectExpr("id AS shop")
    indexed_df = (
        CategoryIndexerModel.of(codes_df, ["shop"])
        .narrowed_to(batch_df, 15)
        .transform(batch_df)
    )
    assert not has_semi_join(indexed_df, capsys)
    assert sorted(indexed_df.collect()) == [(shop, shop) for shop in range(15)]


def test_encoder_prefilters_tables_only_for_small_batch(spark, tmp_path, capsys):
    ranges_df, vectors_df = (
        create_empty_df(spark, schema)
        for schema in (schemas.RANGES, schemas.CATEGORY_VECTORS)
    )
    Encoder(ranges_df, vectors_df, "fit").save(str(tmp_path))
    for row_count, expect_semi_join in ((1, True), (15, False)):
        batch_df = spark.range(row_count).selectExpr(
            *(f"id AS {name}" for name in CATEGORICAL_INPUTS)
        )
        encoder = Encoder.load(spark, str(tmp_path)).narrowed_to(batch_df)
        assert [
            has_semi_join(lookup_df, capsys)
            for lookup_df in (encoder.ranges, encoder.vectors)
        ] == [expect_semi_join] * 2


def test_resolve_batch_skips_static_table_prefilter_for_large_batch(spark, capsys):
    ids_df = spark.range(15)
    line_key_exprs = ("string(id) AS uid_purchase", "1 AS position_order")
    value_exprs = (
        "1 AS quantity",
        "id AS amount",
        "0 AS discount_value",
        "DATE'2024-01-01' AS date_commit",
    )
    resolved_df = resolve_batch(
        ids_df.selectExpr(*line_key_exprs, "string(id) AS goods_code", *value_exprs),
        ids_df.selectExpr(
            line_key_exprs[0], "DATE'2024-01-01' AS oper_day", "1 AS shop"
        ),
        ids_df.selectExpr(*line_key_exprs, "'A' AS action_type"),
        ids_df.selectExpr("string(id) AS goods_code", "'P' AS goods_code_1c"),
        ALL_TIME,
    )
    assert not has_semi_join(resolved_df, capsys)
    assert sorted(resolved_df.select("amount", "action_type").collect()) == [
        (amount, "A") for amount in range(15)
    ]
