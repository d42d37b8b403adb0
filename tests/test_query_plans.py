"""Tests for the physical plan properties that determine whether a job scales on a cluster."""

import re

import pytest
from pyspark.sql.functions import count

from shelfcast.functions.calendar import year_month
from shelfcast.jobs.sales import join_line_promotions
from shelfcast.operators import baskets, joins
from shelfcast.operators.joins import join_aggregate
from shelfcast.operators.prepare import prepare_features
from shelfcast.periods import ALL_TIME, Period
from shelfcast.plans import audits, demand, history, panel, sales, upstream
from shelfcast.session import changed_settings
from shelfcast.sources.scratch import materialize
from shelfcast.sources.tables import RawTables
from shelfcast.streaming.sales import resolve_batch
from tests.rows import make_raw_tables

NO_AUTO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": -1}
LOW_SKEW_THRESHOLD_CONF = {
    **NO_AUTO_BROADCAST_CONF,
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": 2,
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain()
        return capsys.readouterr().out

    return explain


def whole_feature_chain(spark, data_dir):
    enriched_df = upstream.build_enriched_rows(RawTables(spark, data_dir))
    return prepare_features(enriched_df, baskets.compute_shop_baskets(enriched_df))


@pytest.mark.parametrize(
    "query",
    [
        whole_feature_chain,
        sales.promo_summary,
        panel.price_levels,
        history.sliding_sequences,
        audits.extract_loss_audit,
        audits.product_code_conflicts,
        audits.stock_till_reconciliation,
        demand.forecast_error_rollup,
        demand.new_item_ramp,
    ],
)
def test_plans_stay_distributed_and_force_broadcast_only_for_calendars(
    spark, chain_dir, plan_of, query
):
    with changed_settings(spark, NO_AUTO_BROADCAST_CONF):
        plan = plan_of(query(spark, chain_dir))
    assert not re.search("Python|InPandas|Cartesian|NestedLoop|ExistingRDD", plan)
    assert all(
        re.fullmatch(r"oper_day#\d+", join_key)
        for join_key in re.findall(r"BroadcastHashJoin \[(.*?)\]", plan)
    )
    assert all(
        "partial_" in child_node
        for child_node in re.findall(r"Exchange SinglePartition.*\n(.*)", plan)
    )


def test_history_features_share_one_shuffle_and_one_window(plan_of, trained):
    plan = plan_of(upstream.prepare_from_enriched(trained.enriched))
    assert (
        len(re.findall(r"Exchange hashpartitioning\(shop#\d+L, goods_code", plan)) == 1
    )
    assert len(re.findall(r"Window .*goods_code", plan)) == 1


def test_widest_codegen_stages_stay_within_jit_method_size_limit(
    spark, capsys, trained
):
    with changed_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        output_df = (
            upstream.prepare_from_enriched(trained.enriched)
            .withColumn("ym", year_month())
            .sortWithinPartitions("ym")
        )
        for df in (output_df, trained.forecaster.predict(trained.rows)):
            df.explain("codegen")
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    assert 0 < max(map(int, method_sizes)) <= 8000


def test_scans_use_predicate_pushdown_and_column_pruning(spark, chain_dir, plan_of):
    with changed_settings(spark, {"spark.sql.maxMetadataStringLength": 1000}):
        plan = plan_of(
            join_line_promotions(RawTables(spark, chain_dir), Period.months("2024-03"))
        )
    for column in ("oper_day", "date_commit", "transaction_time"):
        assert f"LessThan({column},2024-04-01" in plan
    assert "unit_cost" not in plan


def test_join_aggregate_splits_skewed_key(spark, plan_of):
    df = spark.range(0, 30_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "md5(string(id)) AS text"
    )
    with changed_settings(spark, LOW_SKEW_THRESHOLD_CONF):
        joined_df = join_aggregate(
            df, df.groupBy("key").agg(count("*").alias("rows")), ["key"]
        )
        assert len(joined_df.collect()) == 30_000
    assert "skew=true" in plan_of(joined_df)


def test_skewed_receipt_and_product_keys_are_split_in_every_join(
    spark, tmp_path, plan_of
):
    lines = [
        {
            "uid_purchase": key,
            "goods_code": key,
            "position_order": n,
            "amount": n * 7919 % 10007,
        }
        for n, key in enumerate(str(n) if n % 3 else "0" for n in range(12_000))
    ]
    tables = make_raw_tables(
        spark,
        tmp_path,
        positions=lines,
        purchases=[
            {"uid_purchase": str(n), "purchase_number": n} for n in range(12_000)
        ],
        goods=[{"goods_code": str(n)} for n in range(12_000)],
    )
    with changed_settings(spark, LOW_SKEW_THRESHOLD_CONF):
        resolved_df = join_line_promotions(tables)
        assert len(resolved_df.collect()) == len(lines)
    skew_join_keys = re.findall(
        r"SortMergeJoin\(skew=true\) \[(\w+)", plan_of(resolved_df)
    )
    assert {"uid_purchase", "goods_code", "shop_number"} <= set(skew_join_keys)


@pytest.mark.parametrize("broadcast_keys", [100_000, 10])
def test_micro_batch_splits_skewed_keys_and_prefilters_static_tables_when_broadcastable(
    spark, plan_of, monkeypatch, broadcast_keys
):
    def make_table(row_count, *exprs):
        return materialize(
            spark.range(0, row_count, numPartitions=8).selectExpr(*exprs), "table"
        )

    monkeypatch.setattr(joins, "MAX_BROADCAST_KEYS", broadcast_keys)
    uid_expr = "string(id) AS uid_purchase"
    skewed_key_expr = "string(if(id % 3 = 0, 0, id))"
    batch_df = make_table(
        12_000,
        f"{skewed_key_expr} AS uid_purchase",
        f"{skewed_key_expr} AS goods_code",
        "id AS position_order",
        "1 AS quantity",
        "id * 7919 % 10007 AS amount",
        "0 AS discount_value",
        "DATE'2024-01-01' AS date_commit",
    )
    receipts_df = make_table(
        30_000, uid_expr, "DATE'2024-01-01' AS oper_day", "1 AS shop"
    )
    promotions_df = make_table(
        30_000, uid_expr, "id AS position_order", "'A' AS action_type"
    )
    goods_df = make_table(30_000, "string(id) AS goods_code", "'P' AS goods_code_1c")
    with changed_settings(spark, LOW_SKEW_THRESHOLD_CONF):
        resolved_df = resolve_batch(
            batch_df, receipts_df, promotions_df, goods_df, ALL_TIME
        )
        assert len(resolved_df.collect()) == 12_000
    plan = plan_of(resolved_df).split("Initial Plan")[0]
    assert {"uid_purchase", "goods_code"} <= set(
        re.findall(r"SortMergeJoin\(skew=true\) \[(\w+)", plan)
    )
    prefiltered_scans = re.findall(
        r"BroadcastHashJoin.*LeftSemi.*\n(?:.*(?:Filter|Project|ToRow).*\n)*?.*FileScan",
        plan,
    )
    assert len(prefiltered_scans) == (3 if broadcast_keys > 12_000 else 0)
