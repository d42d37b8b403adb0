"""Tests that row numbers within a shard are assigned at read time."""

from shelfcast.session import changed_settings
from shelfcast.sources.ordered import with_storage_row_number
from shelfcast.sources.scratch import materialize
from tests.test_panel_footprint import count_shuffles_with_column


def test_stored_rows_are_numbered_without_shuffle(spark, capsys):
    stored_df = materialize(
        spark.range(90, numPartitions=4).selectExpr("id", "id % 2 AS shard"),
        "shards",
        ("shard",),
    )
    with changed_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": 1}):
        numbered_df = with_storage_row_number(stored_df, ["shard"])
        assert count_shuffles_with_column("id", numbered_df, capsys) == 0
        assert sorted(map(tuple, numbered_df.collect())) == [
            (n, n % 2, n // 2 + 1) for n in range(90)
        ]
