"""Tests that forward-filling prices reuses the existing shuffle of the stock rows."""

from shelfcast.operators.prices import repair_prices
from shelfcast.sources.scratch import materialize


def test_price_forward_fill_reuses_exchange(spark, capsys):
    stock_df = spark.range(200).selectExpr(
        "id DIV 100 AS shop",
        "'P' AS goods_code_1c",
        "'001' AS goods_code",
        "date_add(DATE'2024-01-01', int(id % 100)) AS oper_day",
        "if(id IN (5, 70), id, 0) AS price",
    )
    repaired_df = repair_prices(materialize(stock_df, "stock"))
    assert sorted(row.price for row in repaired_df.collect()) == [5] * 70 + [70] * 30
    repaired_df.explain()
    assert "ReusedExchange" in capsys.readouterr().out
