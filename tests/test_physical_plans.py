"""Tests for the scans and shuffles in the reports' executed physical plans."""

import re
from datetime import date
from unittest.mock import patch

import pytest

from tests.building import make_cancel, make_df, sale, setting
from tillhouse.jobs import bronze, silver
from tillhouse.jobs.dimensions import replace_dimensions
from tillhouse.plans.catalogue import PLANS
from tillhouse.plans.inputs import open_inputs
from tillhouse.schemas import SOURCE_COLUMNS


@pytest.fixture
def executed(spark, small_data, capsys):
    def get_executed_plan(name, data_dir=small_data):
        with setting(spark, "spark.sql.maxMetadataStringLength", "1000"):
            result_df = PLANS[name](spark, data_dir)
            result_df.collect()
            result_df.explain()
        return capsys.readouterr().out.split("== Initial Plan ==")[0]

    return get_executed_plan


def test_scan_uses_predicate_pushdown_and_column_pruning(executed):
    plan = executed("top_stores_by_revenue")
    assert "EqualTo(operation_type,SALE)" in plan
    assert "struct<store_id:bigint,operation_type:string,price_paid_kop:bigint>" in plan


@pytest.mark.parametrize(
    "name",
    ["sold_line_amounts", "top_priced_lines", "rejected_rows", "csv_malformed_lines"],
)
def test_row_level_reports_do_not_shuffle(executed, name):
    assert not re.search(r"\bExchange\b", executed(name))


def test_disabling_auto_broadcast_avoids_broadcasts_and_scans_feed_once(
    spark, executed
):
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        plan = executed("cumulative_revenue")
    assert "Broadcast" not in plan
    assert plan.count("till_operations.parquet") == 1
    assert "partial_min_by" in plan


@pytest.mark.usefixtures("either_join")
def test_cleaning_uses_one_scan_and_one_full_row_shuffle(spark, small_data, capsys):
    silver_df = open_inputs(spark, small_data).silver(*SOURCE_COLUMNS)
    with setting(spark, "spark.sql.maxMetadataStringLength", "1000"):
        silver_df.collect()
        silver_df.explain()
    plan = re.sub(
        r"(?m)^.*ReusedExchange.*$",
        "",
        capsys.readouterr().out.split("Initial Plan")[0],
    )
    assert plan.count("till_operations.parquet") == plan.count("partial_min_by") == 1
    # The second exchange on event_id shuffles only the distinct cancelled IDs.
    assert len(re.findall(r"\bExchange hashpartitioning\(event_id", plan)) == 2


@pytest.mark.parametrize(
    "name",
    [
        "broken_row_profile",
        "source_rule_violations",
        "store_features",
        "return_sale_links",
    ],
)
def test_reports_avoid_nested_loop_joins_and_python_udfs(executed, name):
    plan = executed(name)
    assert not re.search("NestedLoop|Cartesian|Python", plan)
    assert "customer_id" not in plan


def test_single_day_report_prunes_silver_partitions(spark, house, stores, executed):
    replace_dimensions(house, stores=stores)
    bronze.load_feed(house.bronze, make_df(spark, [sale(1, at=1), sale(2, at=25)]))
    silver.merge_new_loads(house)
    plan = executed("receipt_dataset", house.root)
    assert re.search(
        rf"PartitionFilters: \[[^]]*event_date#\d+ = {date(2026, 9, 5)}", plan
    )
    assert "sales_bronze" not in plan


def test_merge_shuffles_full_rows_by_id_only_for_cleaning(spark, house, stores, capsys):
    silver.merge(house.silver, make_df(spark, [sale(1), sale(5)]), stores)
    original_stage = house.silver.stage

    def explain_and_stage(df):
        df.collect()
        df.explain("formatted")
        return original_stage(df)

    batch_df = make_df(
        spark, [sale(1), sale(2, at=30), sale(3, at=30), make_cancel(9, of=3, at=30)]
    )
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        with patch.object(house.silver, "stage", explain_and_stage):
            silver.merge_increment(house, batch_df, stores)
    plan = capsys.readouterr().out
    final_plan = plan[: plan.index("\n+- == Initial Plan ==")]
    id_exchanges = re.findall(
        r"(\d+)\) Exchange\nInput (.*)\nArguments: hashpartitioning\(event_id", plan
    )
    shuffle_inputs = [
        columns
        for node_id, columns in id_exchanges
        if f"Exchange ({node_id})" in final_plan
    ]
    assert any("valueWithExtremumOrdering" in columns for columns in shuffle_inputs)
    assert not any("price_paid_kop" in columns for columns in shuffle_inputs)
