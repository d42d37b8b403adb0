"""Tests that category codes and vectors are looked up without a shuffle per categorical column."""

from shelfcast.operators.vocabulary import with_vocabulary_fields
from shelfcast.session import changed_settings
from tests.test_panel_footprint import count_shuffles_with_column

TINY_BROADCAST_THRESHOLD_CONF = {"spark.sql.autoBroadcastJoinThreshold": 1}


def test_shuffles_rows_only_when_vocabulary_exceeds_broadcast_limit(
    spark, capsys, monkeypatch
):
    column_name_expr = "if(id < 2, 'shop', 'category') AS column_name"
    vocabulary_df = spark.range(7).selectExpr(
        column_name_expr, "string(id) AS value", "id * 10 AS code"
    )
    df = spark.range(9).selectExpr(
        "id AS price", "nullif(id % 4, 3) AS shop", "string(id) AS category"
    )
    with changed_settings(spark, TINY_BROADCAST_THRESHOLD_CONF):
        broadcast_join_df = with_vocabulary_fields(
            df, vocabulary_df, ["shop", "category"], "code"
        )
        assert count_shuffles_with_column("price", broadcast_join_df, capsys) == 0
        monkeypatch.setattr("shelfcast.operators.vocabulary.MAX_BROADCAST_ENTRIES", 2)
        shuffle_join_df = with_vocabulary_fields(
            df, vocabulary_df, ["shop", "category"], "code"
        )
        assert count_shuffles_with_column("price", shuffle_join_df, capsys) == 1
        expected = [
            (n, {0: 0, 1: 10}.get(n % 4), n * 10 if 2 <= n < 7 else None)
            for n in range(9)
        ]
        for actual_df in (broadcast_join_df, shuffle_join_df):
            assert (
                sorted(
                    actual_df.select("price", "shop_code", "category_code").collect()
                )
                == expected
            )
