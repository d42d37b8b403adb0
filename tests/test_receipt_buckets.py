"""Tests that the panel joins lines to receipts through bucketed scratch tables."""

from shelfcast.jobs import sales
from shelfcast.periods import Period
from shelfcast.plans import upstream
from shelfcast.sources import buckets
from shelfcast.sources.tables import RawTables
from tests.compare import assert_same_rows
from tests.plans import capture_write_shuffles


def test_panel_does_not_shuffle_lines_by_receipt_key(
    spark, chain_dir, monkeypatch, capsys
):
    panel_df, shuffles = capture_write_shuffles(
        spark,
        monkeypatch,
        lambda: upstream.build_enriched_rows(RawTables(spark, chain_dir)),
    )
    panel_df.explain()
    assert "hashpartitioning(uid_purchase" not in capsys.readouterr().out
    assert not any("quantity" in columns for columns in shuffles)


def test_multi_bucket_join_matches_shuffle_join(spark, chain_dir, monkeypatch):
    monkeypatch.setattr(buckets, "_MOST_ROWS", 1000)
    tables = RawTables(spark, chain_dir)
    period = Period.months("2024-02", "2024-03")
    assert buckets.estimate_bucket_count(tables["positions"]) > 1
    assert_same_rows(
        sales.join_line_promotions_for_days(tables, period),
        sales.join_line_promotions(tables).filter(period.holds()),
    )
