"""Test the physical plan properties that determine whether a job scales."""

import re

import pytest

from orderloom import Mart
from orderloom.plans import mart as mart_module
from orderloom.registry import QUERIES
from orderloom.sources.exports import ExportFolder

pytestmark = pytest.mark.usefixtures("at_scale")


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def find_shuffles(plan):
    return re.findall(
        r"Arguments: (hashpartitioning|rangepartitioning|SinglePartition)", plan
    )


def test_fact_plan_uses_salted_joins_and_no_unchecked_broadcasts(
    spark, unruly_shop, plan_of
):
    plan = plan_of(Mart.open(spark, unruly_shop).fact)
    assert len(re.findall(r"Left keys \[2\]: .*_salt", plan)) == 3
    assert not re.search("Broadcast|Cartesian|Python|Window", plan)


def test_scoring_does_not_shuffle_customers(spark, small_shop, plan_of):
    assert not find_shuffles(plan_of(Mart.open(spark, small_shop).customers))


def test_order_count_reuses_revenue_join_partitioning(spark, small_shop, plan_of):
    plan = plan_of(QUERIES["customer_metrics"](spark, small_shop))
    assert find_shuffles(plan) == ["hashpartitioning"] * 5


def test_order_revenue_uses_one_shuffle_and_no_join(spark, small_shop, plan_of):
    plan = plan_of(QUERIES["order_revenue"](spark, small_shop))
    assert find_shuffles(plan) == ["hashpartitioning"] and "Join" not in plan


def test_scans_prune_columns_and_push_down_status_filter(spark, small_shop, plan_of):
    plan = plan_of(QUERIES["churn_check"](spark, small_shop))
    assert re.findall(r"ReadSchema: struct<(.*)>", plan.replace(":string", "")) == [
        "customer_id,order_status,order_purchase_timestamp",
        "customer_id,customer_unique_id",
    ]
    assert "In(order_status" in plan


def test_top_n_limit_is_applied_before_shuffle(spark, small_shop, plan_of):
    assert "TakeOrderedAndProject" in plan_of(
        QUERIES["top_customers"](spark, small_shop)
    )
    assert "row_number(), 100, Partial" in plan_of(
        QUERIES["winback_targets"](spark, small_shop)
    )


@pytest.mark.parametrize("side", ["item", "payment"])
def test_item_and_payment_totals_each_scan_one_table(spark, small_shop, plan_of, side):
    plan = plan_of(QUERIES[f"{side}_totals"](spark, small_shop))
    (read_schema,) = re.findall(r"ReadSchema: (.*)", plan)
    assert side in read_schema


def test_geolocated_sales_push_down_status_filter(
    spark, small_shop, plan_of, monkeypatch
):
    monkeypatch.setattr(mart_module, "stage", lambda df: df)
    sales_df = Mart.open(spark, small_shop).stage_sales(located=True).sales
    assert "In(order_status" in plan_of(sales_df)


def test_customer_table_scans_orders_three_times(spark, small_shop):
    exports = dict(ExportFolder(spark, small_shop))
    rows_read = spark.sparkContext.accumulator(0)
    orders_df = exports["shop_orders"]

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    Mart(
        exports | {"shop_orders": orders_df.mapInArrow(count_rows, orders_df.schema)}
    ).customers.collect()
    assert rows_read.value == 3 * orders_df.count()
