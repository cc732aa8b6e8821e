"""Test that incremental updates are idempotent and independent of batching and order."""

from datetime import datetime

import pytest
from pyspark.sql.functions import col, dayofmonth

from orderloom import Mart, Settings
from orderloom.functions.numbers import cast_decimals_to_double
from orderloom.incremental.customers import (
    IncrementalCustomerTable,
    customer_table_refresh,
)
from orderloom.incremental.fact import IncrementalFactTable, fact_orders_upsert
from orderloom.incremental.history import SegmentHistory, customer_segment_history
from orderloom.models.churn import churn_risk_scoring
from orderloom.streaming.orders import stream_order_status
from tests.comparing import assert_matches_definition
from tests.marketplaces import SNAPSHOT, build_small_shop_rows, write_exports


@pytest.fixture
def mart(spark, unruly_shop):
    return Mart.open(spark, unruly_shop)


def test_stale_update_does_not_restore_deleted_order(spark, tmp_path):
    updates = [
        (1, datetime(2018, 10, 1), "o01", "c1", "shipped", "2017-01-31 10:00:00"),
        (2, datetime(2018, 10, 2), "o01", "c1", "shipped", "lost"),
    ]
    tables = build_small_shop_rows() | {"order_updates": updates}
    mart = Mart.open(spark, write_exports(tmp_path / "in", tables))
    fact = IncrementalFactTable(spark, f"{tmp_path}/fact")
    fact.initialize(mart)
    for update_id in (2, 1):
        fact.merge(
            mart, mart.exports["order_updates"].where(col("update_id") == update_id)
        )
        assert fact.read().where("order_id = 'o01'").isEmpty()


def test_incremental_customer_refresh_matches_full_rebuild(
    spark, mart, unruly_shop, tmp_path
):
    customers = IncrementalCustomerTable(spark, str(tmp_path))
    customers.initialize(mart)
    updates_df = mart.exports["order_updates"]
    for day in (21, 22, 20):
        assert customers.refresh(
            mart, updates_df.where(dayofmonth("changed_at") == day)
        ).count()
    version = customers.table.version
    assert customers.refresh(mart, updates_df).isEmpty()
    assert customers.table.version == version
    stored_df = cast_decimals_to_double(customers.table.read())
    assert_matches_definition(stored_df, unruly_shop, "current_customers")


def test_small_customer_update_is_merged_without_full_rewrite(spark, tmp_path):
    reassigned_order = (
        1,
        datetime(2018, 10, 1),
        "o10",
        "c9",
        "delivered",
        "2018-08-20 00:00:00",
    )
    data_dir = write_exports(
        tmp_path / "in", build_small_shop_rows() | {"order_updates": [reassigned_order]}
    )
    mart = Mart.open(spark, data_dir)
    customers = IncrementalCustomerTable(spark, f"{tmp_path}/table")
    customers.initialize(mart)
    changes_df = customers.refresh(mart, mart.exports["order_updates"])
    assert {row[:2] for row in changes_df.collect()} == {
        ("u7", "deleted"),
        ("u8", "inserted"),
    }
    assert any(tmp_path.glob("table/*1-changes-*"))
    stored_df = cast_decimals_to_double(customers.table.read())
    assert_matches_definition(stored_df, data_dir, "current_customers")


def test_incremental_history_matches_backfill(spark, mart, unruly_shop, tmp_path):
    history = SegmentHistory(spark, str(tmp_path))
    sales_df = mart.stage_sales().sales
    year_end = datetime(2023, 12, 31, 23, 59, 59)
    may_cutoff = datetime(2023, 5, 9)
    june_cutoff = datetime(2024, 6, 2)
    for cutoff in (may_cutoff, year_end, year_end, june_cutoff, SNAPSHOT, year_end):
        history.extend(sales_df, cutoff)
    assert history.loaded_until == SNAPSHOT
    assert len(list(tmp_path.glob("0*"))) == 4
    assert_matches_definition(
        history.table.read(), unruly_shop, "customer_segment_history"
    )


def test_history_matches_backfill_after_late_and_canceled_orders(spark, tmp_path):
    orders = build_small_shop_rows()["shop_orders"]
    late_orders = [
        ("o20", "c9", "shipped", "2018-06-15"),
        ("o21", "c6", "shipped", "2018-07-01"),
    ]
    without_latest_sale = [order for order in orders if order[0] != "o03"]
    for step, rows in enumerate(
        [orders, orders + late_orders, without_latest_sale + late_orders, []]
    ):
        data_dir = write_exports(
            tmp_path / str(step), build_small_shop_rows() | {"shop_orders": rows}
        )
        history_df = customer_segment_history(
            spark, data_dir, output_dir=f"{tmp_path}/out"
        )
        assert_matches_definition(history_df, data_dir, "customer_segment_history")


@pytest.mark.parametrize(
    "job",
    [
        fact_orders_upsert,
        customer_table_refresh,
        customer_segment_history,
        churn_risk_scoring,
        stream_order_status,
    ],
)
def test_stateful_jobs_reject_changed_settings(spark, empty_shop, tmp_path, job):
    job(spark, empty_shop, output_dir=str(tmp_path))
    with pytest.raises(
        ValueError, match=r'valid_statuses was .* and is now \["delivered"\]'
    ):
        job(spark, empty_shop, Settings(valid_statuses=("delivered",)), str(tmp_path))
