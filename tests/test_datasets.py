"""Tests for vocabularies, dataset splits, training chunks and shards."""

import math
from collections import Counter
from pathlib import Path

import pandas as pd
import pytest

from shelfcast import features, keys
from shelfcast.defaults import HOLDOUT, TRAINING_PERIOD
from shelfcast.operators import sampling, vocabulary
from shelfcast.plans import datasets, upstream
from shelfcast.plans.sql import load_statement
from shelfcast.session import changed_settings
from shelfcast.sources.tables import RawTables, create_small_df
from tests.compare import assert_same_rows, run_sql
from tests.rows import make_raw_df, make_stock_series, values

MANY_PARTITIONS_CONF = {
    "spark.sql.shuffle.partitions": 5,
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def assert_uncorrelated_with_day(rows: pd.DataFrame, column: str):
    correlation = rows[column].corr(rows.oper_day.map(lambda day: day.toordinal()))
    assert abs(correlation) < 5 / math.sqrt(len(rows))


def test_vocabulary_orders_numbers_numerically_and_strings_bytewise(spark):
    df = create_small_df(
        spark,
        [(10, "a"), (2, "Я"), (1, ""), (2, "B"), (-3, None)],
        "shop bigint, action_type string",
    )
    with changed_settings(spark, MANY_PARTITIONS_CONF):
        vocabulary_df = vocabulary.build_vocabularies(df, ["shop", "action_type"])
    assert values(vocabulary_df, "code", "value", "row_count", by=("column_name",)) == [
        (0, "", 1),
        (1, "B", 1),
        (2, "a", 1),
        (3, "Я", 1),
        (0, "-3", 1),
        (1, "1", 1),
        (2, "2", 2),
        (3, "10", 1),
    ]


def test_embedding_widths(spark):
    sizes_df = create_small_df(spark, [(0,), (1,), (100,), (100_000,)], "n bigint")
    assert values(
        sizes_df.select(vocabulary.embedding_width("n").alias("width")), "width"
    ) == [2, 2, 6, 50]


def test_approx_distinct_counts_are_close_to_exact_counts(spark, chain_dir):
    stock_pdf = pd.read_parquet(Path(chain_dir, "leftovers.parquet"))
    stock_pdf["series"] = list(zip(stock_pdf.shop, stock_pdf.goods_code))
    groups = {
        "all": stock_pdf,
        **dict(list(stock_pdf.groupby(stock_pdf.oper_day.astype(str).str[:7]))),
    }
    actual = datasets.approx_category_counts(spark, chain_dir).collect()
    assert len(actual) == len(groups) * (len(features.STOCK_CATEGORIES) + 1)
    for column, month, estimate in actual:
        assert estimate == pytest.approx(
            groups[month][column].nunique(), rel=0.05, abs=2
        )


def test_approx_distinct_counts_handle_high_cardinality_and_all_null_columns(spark):
    df = spark.range(300_000).selectExpr(
        "DATE'2024-01-01' AS oper_day", "string(id) AS code", "string(NULL) AS void"
    )
    estimates_df = vocabulary.estimate_distinct_counts(
        df, {"code": ["code"], "void": ["void"]}
    )
    assert values(estimates_df, "approx_count", by=("column_name",)) == pytest.approx(
        [300_000, 300_000, 0, 0], rel=0.05
    )


def test_holdout_split_has_exact_sizes(spark, chain_dir):
    split_pdf = datasets.holdout_split(spark, chain_dir).toPandas()
    train_pdf, holdout_pdf = (
        split_pdf[split_pdf.oper_day.map(period.__contains__)]
        for period in (TRAINING_PERIOD, HOLDOUT)
    )
    assert (
        len(split_pdf)
        == RawTables(spark, chain_dir)
        .stock()
        .where(TRAINING_PERIOD.spanning(HOLDOUT).holds())
        .count()
    )
    assert (
        set(train_pdf.split_name) == {"train"} and train_pdf.shuffle_rank.isna().all()
    )

    n = len(holdout_pdf)
    holdout_pdf = holdout_pdf.sort_values("shuffle_rank")
    assert list(holdout_pdf.shuffle_rank) == list(range(1, n + 1))
    unused_count = 19 * n // 20 - n // 20
    assert list(holdout_pdf.split_name) == ["validation"] * (n // 20) + [
        "unused"
    ] * unused_count + ["test"] * (n - 19 * n // 20)
    assert_uncorrelated_with_day(holdout_pdf, "shuffle_rank")


def test_hash_splits_are_about_five_percent_and_independent_of_other_rows(
    spark, chain_dir
):
    split_df = datasets.approx_holdout_split(spark, chain_dir)
    split_sizes = Counter(values(split_df, "split_name"))
    row_count = split_df.count()
    for name in ("validation", "test"):
        assert split_sizes[name] == pytest.approx(
            0.05 * row_count, abs=1.2 * math.sqrt(row_count) + 2
        )
    single_shop_df = split_df.where("shop = 2")
    assert_same_rows(
        single_shop_df.repartition(3).withColumn(
            "split_name", sampling.assign_hash_split()
        ),
        single_shop_df,
    )


@pytest.mark.parametrize(
    ("rows", "sizes"),
    [(1, [1]), (9, [9]), (10, [5, 5]), (17, [6, 6, 5]), (16, [6, 5, 5])],
)
def test_chunks_are_balanced_with_larger_chunks_first(spark, rows, sizes):
    chunks_df = sampling.split_into_chunks(
        make_raw_df(spark, "leftovers", make_stock_series(stock=[1] * rows)),
        chunk_rows=5,
        batch_rows=2,
    )
    assert values(chunks_df, "chunk_no", "row_position", "batch_no", by=()) == [
        (chunk, position, math.ceil(position / 2))
        for chunk, size in enumerate(sizes, start=1)
        for position in range(1, size + 1)
    ]


def test_random_order_depends_on_seed_but_not_on_partitioning(spark, chain_dir):
    chunks = datasets.training_chunks(spark, chain_dir, chunk_rows=2000).toArrow()
    with changed_settings(spark, MANY_PARTITIONS_CONF):
        repartitioned_df = (
            RawTables(spark, chain_dir).stock(*keys.SERIES_DAY_KEY).repartition(7)
        )
        assert_same_rows(sampling.split_into_chunks(repartitioned_df, 2000), chunks)
    with pytest.raises(AssertionError):
        assert_same_rows(
            datasets.training_chunks(spark, chain_dir, chunk_rows=2000, seed=1), chunks
        )
    assert_uncorrelated_with_day(chunks.to_pandas(), "chunk_no")
    assert_uncorrelated_with_day(chunks.to_pandas(), "row_position")


def test_shards_are_stratified_by_month_and_randomly_ordered(spark, chain_dir):
    sharded_pdf = datasets.training_shards_write(spark, chain_dir).toPandas()
    prepared_pdf = run_sql(load_statement("prepared_panel"), chain_dir).to_pandas()
    expected_pdf = prepared_pdf[prepared_pdf.oper_day.map(TRAINING_PERIOD.__contains__)]
    columns = [*keys.SERIES_DAY_KEY, "is_sell"]
    assert sorted(sharded_pdf[columns].values.tolist()) == sorted(
        expected_pdf[columns].values.tolist()
    )
    for _, month_pdf in sharded_pdf.groupby(
        sharded_pdf.oper_day.map(lambda day: day.month)
    ):
        assert Counter(month_pdf.shard) == {
            1: math.ceil(len(month_pdf) / 2),
            2: len(month_pdf) // 2,
        }
        assert_uncorrelated_with_day(month_pdf, "shard")
    for _, shard_pdf in sharded_pdf.groupby("shard"):
        assert sorted(shard_pdf.row_position) == list(range(1, len(shard_pdf) + 1))
        assert_uncorrelated_with_day(shard_pdf, "row_position")


@pytest.fixture(scope="module")
def normalized(spark, chain_dir):
    return upstream.build_normalized_warehouse(
        RawTables(spark, chain_dir), TRAINING_PERIOD.spanning(HOLDOUT)
    )
