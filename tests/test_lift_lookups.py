"""Tests that category lifts are joined without shuffling the input rows for each category."""

from shelfcast.models.lifts import with_lifts
from shelfcast.session import changed_settings
from tests.test_category_lookups import TINY_BROADCAST_THRESHOLD_CONF
from tests.test_panel_footprint import count_shuffles_with_column


def test_small_lift_table_is_joined_without_shuffling_input_rows(spark, capsys):
    lifts_df = spark.range(2).selectExpr(
        "'shop' AS column_name", "string(id) AS value", "id + 0.5D AS lift"
    )
    df = spark.range(4).selectExpr(
        "array(double(id)) AS numbers", "nullif(id, 3) AS shop"
    )
    with changed_settings(spark, TINY_BROADCAST_THRESHOLD_CONF):
        result_df = with_lifts(df, lifts_df, ["shop"])
        assert count_shuffles_with_column("numbers", result_df, capsys) == 0
        assert sorted(row.numbers for row in result_df.collect()) == [
            [0, 0.5],
            [1, 1.5],
            [2, 0],
            [3, 0],
        ]
