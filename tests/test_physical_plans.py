"""Tests for the physical plan properties that determine performance on large and skewed data."""

import re

import pytest
from pyspark.sql import functions as F

from tallydock.commands import commands
from tallydock.operators import grid
from tallydock.operators.joins import join_lookup
from tallydock.operators.picking import last_per_key


@pytest.fixture
def plan_of(capsys, configure):
    configure(
        {
            "spark.sql.maxMetadataStringLength": 2000,
            "spark.sql.debug.maxToStringFields": 200,
        }
    )

    def explain(df, mode="simple"):
        capsys.readouterr()
        df.explain(mode)
        return capsys.readouterr().out

    return explain


@pytest.fixture
def plan(spark, sample_tables, plan_of):
    return lambda name: plan_of(commands()[name](spark, sample_tables("sf0.001")))


@pytest.mark.parametrize(
    "name",
    [
        "supply_order_rows",
        "document_categories",
        "account_task_coverage",
        "fbo_receipts_by_product",
    ],
)
def test_response_bodies_are_parsed_once_per_scan(plan, name):
    plan_text = plan(name)
    assert (
        plan_text.count("from_json(StructField(objects")
        == len(re.findall("ReadSchema: .*body:string", plan_text))
        > 0
    )
    assert (
        "CartesianProduct" not in plan_text
        and "NestedLoop" not in plan_text
        and "BatchEvalPython" not in plan_text
    )


@pytest.mark.parametrize("name", ["order_status_periods"])
def test_plan_has_single_shuffle(plan, name):
    assert plan(name).count("Exchange hashpartitioning") == 1


@pytest.mark.parametrize("name", ["supply_page_rows", "fetch_outcome_counts"])
def test_shuffles_are_independent_of_input_size(spark, sample_tables, plan_of, name):
    plans = [
        plan_of(commands()[name](spark, sample_tables(scale_factor)))
        for scale_factor in ("sf0.001", "sf0.1")
    ]
    small_exchanges, large_exchanges = (
        re.findall(r"Exchange (\w+)", plan_text) for plan_text in plans
    )
    assert (
        small_exchanges == large_exchanges
        and "RoundRobinPartitioning" not in large_exchanges
    )


def test_last_per_key_applies_partial_group_limit_before_shuffle(spark, plan_of):
    df = spark.range(90).selectExpr("if(id < 30, 0, id) AS key", "id")
    _, _, before_shuffle = plan_of(last_per_key(df, ["key"], ["id"])).partition(
        "Exchange"
    )
    assert re.search("WindowGroupLimit .* Partial", before_shuffle)


@pytest.mark.parametrize("name", ["fbo_receipts_by_product", "top_products_by_account"])
def test_every_row_number_window_uses_group_limit(plan, name):
    plan_text = plan(name)
    assert (
        plan_text.count("Window [row_number()")
        == len(re.findall("WindowGroupLimit .* Final", plan_text))
        > 0
    )


def test_pending_orders_are_partially_aggregated_before_shuffle(plan, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    scan_consumers = re.findall(
        r"(.*)\n(?:.*(?:Project|Filter).*\n)*.*FileScan.*order_status_log",
        plan("stock_ledger"),
    )
    assert len(scan_consumers) == 2 and all(
        "partial_" in node for node in scan_consumers
    )


@pytest.fixture
def small_skew_counts(configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.forceOptimizeSkewedJoin": False,
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": 2,
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )


def test_layout_join_splits_skewed_sheet_partition(spark, small_skew_counts, plan_of):
    sheets_df = spark.range(0, 90_000, 1, 12).selectExpr(
        "if(id < 30000, 0, id) AS sheet_id",
        "if(id < 30000, id, 1) AS row_idx",
        "array(md5(string(id))) AS cells",
    )
    result_df = grid.read_columns(
        sheets_df, grid.find_layouts(sheets_df, ["a"], "b"), "key", ["a"]
    ).agg(F.max("key"))
    result_df.collect()
    assert "skew=true" in plan_of(result_df)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_join_with_aggregate_splits_skewed_partition(
    spark, small_skew_counts, plan_of, how
):
    df = spark.range(0, 90_000, 1, 12).selectExpr(
        "if(id < 30000, 0, id) AS key", "xxhash64(id) AS value"
    )
    joined_df = join_lookup(
        df, df.groupBy("key").agg(F.max("value").alias("peak")), ["key"], how
    )
    result_df = joined_df.groupBy("key").agg(F.sum(F.hash(*joined_df.columns)))
    result_df.collect()
    assert "skew=true" in plan_of(result_df)
