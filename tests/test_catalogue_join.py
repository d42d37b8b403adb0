"""Tests that receipt lines are joined to the product catalogue without a shuffle on product code."""

from shelfcast.jobs.sales import join_line_promotions
from shelfcast.session import changed_settings
from tests.rows import make_raw_tables
from tests.test_category_lookups import TINY_BROADCAST_THRESHOLD_CONF
from tests.test_panel_footprint import count_shuffles_with_column


def test_shuffles_lines_only_when_catalogue_exceeds_broadcast_limit(
    spark, tmp_path, capsys, monkeypatch
):
    tables = make_raw_tables(spark, tmp_path, positions=[{}], purchases=[{}])
    with changed_settings(spark, TINY_BROADCAST_THRESHOLD_CONF):
        broadcast_join_df = join_line_promotions(tables)
        assert (
            count_shuffles_with_column("discount_value", broadcast_join_df, capsys) == 0
        )
        monkeypatch.setattr("shelfcast.operators.joins.MAX_BROADCAST_ROWS", 0)
        shuffle_join_df = join_line_promotions(tables)
        assert (
            count_shuffles_with_column("discount_value", shuffle_join_df, capsys) == 1
        )
        assert broadcast_join_df.collect() == shuffle_join_df.collect() != []
