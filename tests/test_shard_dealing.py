"""Tests that shards are assigned from the key columns, so wide rows are shuffled only once."""

from shelfcast import keys
from shelfcast.functions.calendar import year_month
from shelfcast.functions.chance import seeded_hash
from shelfcast.operators.ranking import shuffle_rank
from shelfcast.operators.sampling import assign_shards
from shelfcast.session import changed_settings
from shelfcast.sources.ordered import with_storage_row_number
from shelfcast.sources.scratch import materialize
from tests.test_panel_footprint import count_shuffles_with_column


def test_sharding_shuffles_once_and_matches_sorted_round_robin_with_duplicate_keys(
    spark, capsys
):
    key_exprs = (
        "date_add(DATE'2024-02-01', int(id % 50)) AS oper_day",
        "id DIV 50 AS shop",
        "'001' AS goods_code",
    )
    df = (
        spark.range(300)
        .union(spark.range(20))
        .selectExpr(*key_exprs, "nullif(id, 7) AS price")
    )
    with changed_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        sharded_df = assign_shards(df, 3, seed=5)
        assert count_shuffles_with_column("price", sharded_df, capsys) == 1
        stored_df = with_storage_row_number(
            materialize(sharded_df, "shards", ("shard",)), ["shard"]
        )
    ranked_df = shuffle_rank(
        df.withColumn("ym", year_month()), keys.SERIES_DAY_KEY, 5, "deal", ["ym"]
    )
    round_robin_df = ranked_df.selectExpr(
        *df.columns, "(shuffle_rank - 1) % 3 + 1 AS shard"
    )
    expected = round_robin_df.orderBy(
        "shard", seeded_hash(keys.SERIES_DAY_KEY, 5, "shard order")
    ).collect()
    assert (
        stored_df.orderBy("shard", "row_position").drop("row_position").collect()
        == expected
    )
