"""Tests that promotions are joined to receipt lines without an intermediate aggregation."""

from shelfcast.jobs.sales import join_line_promotions
from shelfcast.session import changed_settings
from tests.rows import make_raw_tables
from tests.test_panel_footprint import (
    NO_AUTO_BROADCAST_CONF,
    count_shuffles_with_column,
)


def test_duplicate_inputs_yield_one_line_with_max_action_type(spark, tmp_path, capsys):
    promotions = [{"action_type": name} for name in ("A", "C", None, "C", "B")]
    duplicated_tables = dict.fromkeys(
        ("positions", "purchases", "loy_transactions"), [{}] * 2
    )
    tables = make_raw_tables(
        spark, tmp_path, loy_discount_position=promotions, **duplicated_tables
    )
    with changed_settings(spark, NO_AUTO_BROADCAST_CONF):
        lines_df = join_line_promotions(tables)
        assert count_shuffles_with_column("transaction_id", lines_df, capsys) == 2
        assert [row.action_type for row in lines_df.collect()] == ["C"]
