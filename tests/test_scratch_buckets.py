"""Tests that bucketed scratch tables, used to join wide rows to their ranges, match unbucketed results."""

import pytest

from shelfcast import features
from shelfcast.sources import buckets, schemas
from shelfcast.sources.tables import conform_to_schema
from tests.compare import assert_same_rows


def make_synthetic_panel(spark):
    expr_overrides = dict.fromkeys(features.STOCK_CATEGORIES, "id % 5 DIV 2") | {
        "shop": "id % 2",
        "goods_code": "id % 5",
    }
    expr_overrides |= {
        "oper_day": "date_add(DATE'2024-01-20', int(id DIV 10))",
        "is_sell": "pmod(hash(id), 2)",
    }
    select_exprs = (
        f"{expr_overrides.get(name, f'pmod(hash(id, {name!r}), 9)')} AS {name}"
        for name in schemas.PREPARED.names
    )
    return conform_to_schema(
        spark.range(900, numPartitions=2).selectExpr(*select_exprs), schemas.PREPARED
    )


@pytest.mark.parametrize("row_count, n_buckets", [(0, 1), (300, 3), (300, 40)])
def test_buckets_preserve_nulls_and_duplicates_and_aggregate_without_shuffle(
    spark, capsys, row_count, n_buckets
):
    df = spark.range(row_count, numPartitions=2).selectExpr(
        "nullif(id % 70, 3) AS shop", "id % 2 AS price"
    )
    counts_df = (
        buckets.materialize_by(df, "rows", ("shop",), n_buckets)
        .groupBy("shop", "price")
        .count()
    )
    counts_df.explain()
    assert "Exchange" not in capsys.readouterr().out
    assert_same_rows(counts_df, df.groupBy("shop", "price").count())
