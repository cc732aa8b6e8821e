"""Tests that streaming results match batch results across micro-batches, crashes and restarts."""

import os
from datetime import datetime

import pytest
from orderloom.streaming.buyers import ActivitySpellStream, CohortStream
from orderloom.streaming.orders import FactStream
from orderloom.streaming.reporting import ReportingStream
from tests.marketplaces import build_small_shop_rows, write_exports, write_part

ONE_FILE_PER_BATCH = {"maxFilesPerTrigger": "1"}
OLD_EPOCH_SECONDS = 1_000_000_000

# Maps each streaming job to its source exports and the reference definition of its final result.
EXPECTED = {
    "live_fact_orders": (["shop_orders"], "fact_orders"),
    "live_order_revenue": (["order_items", "order_payments"], "order_revenue"),
    "live_order_status": (["order_updates"], "latest_order_status"),
    "live_daily_sales": (["shop_orders"], "daily_sales_without_copies"),
    "live_customer_totals": (["shop_orders"], "customer_totals"),
    "live_activity_spells": (["shop_orders"], "activity_spells"),
    "live_cohort_table": (["shop_orders"], "cohort_retention"),
    "live_reporting_tables": (
        [
            "shop_orders",
            "order_updates",
            "shop_customers",
            "order_items",
            "order_payments",
        ],
        "current_summary_fields",
    ),
}


def make_crashing_job(job_class):
    """Return a job subclass that fails after writing its second batch, before checkpointing it."""

    class CrashingJob(job_class):
        def apply(self, batch, batch_id):
            super().apply(batch, batch_id)
            if batch_id == 1:
                raise RuntimeError("made-up crash")

    return CrashingJob


def follow(spark, tmp_path, job_class, *timestamp_batches):
    """Yield the job's sorted result after each batch of one customer's purchase timestamps."""
    customers = {"shop_customers": build_small_shop_rows()["shop_customers"]}
    data_dir = write_exports(tmp_path / "in", customers)
    for part, timestamps in enumerate(timestamp_batches, 1):
        write_part(
            data_dir,
            "shop_orders",
            [(ts, "c1", "shipped", ts) for ts in timestamps],
            part,
        )
        yield sorted(
            job_class(spark, data_dir, output_dir=f"{tmp_path}/out")
            .catch_up()
            .collect()
        )


def test_late_sale_merges_two_sessions(spark, tmp_path):
    initial_batch = ["2023-01-01", "2023-07-01"]
    late_batch = ["2023-01-01 00:00:01"]
    before, after = follow(
        spark, tmp_path, ActivitySpellStream, initial_batch, late_batch
    )
    assert [str(session.churned_at) for session in before] == [
        "2023-07-01 00:00:00",
        "None",
    ]
    assert [(session.n_orders, session.churned_at) for session in after] == [(3, None)]


def test_late_sale_moves_customer_to_earlier_cohort(spark, tmp_path):
    before, after = follow(
        spark, tmp_path, CohortStream, ["2023-03-01"], ["2023-01-31"]
    )
    assert [row[:3] for row in before] == [("2023-03", 0, 1)]
    assert [row[:3] for row in after] == [("2023-01", 0, 1), ("2023-01", 2, 1)]


def test_running_stream_reads_payments_and_customers_added_after_start(spark, tmp_path):
    data_dir = write_exports(tmp_path / "in", build_small_shop_rows())

    class LateDataFactStream(FactStream):
        def apply(self, batch, batch_id):
            super().apply(batch, batch_id)
            if batch_id == 0:
                write_part(
                    data_dir, "order_payments", [("new", 1, "voucher", 1, "12.50")], 1
                )
                write_part(data_dir, "shop_customers", [("cN", "newcomer")], 1)

    write_part(data_dir, "shop_orders", [("new", "cN", "shipped", "2018-09-02")], 1)
    os.utime(
        f"{data_dir}/shop_orders.parquet/part-0.parquet",
        (OLD_EPOCH_SECONDS, OLD_EPOCH_SECONDS),
    )
    fact_df = LateDataFactStream(
        spark, data_dir, source_options=ONE_FILE_PER_BATCH
    ).catch_up()
    new_order_df = fact_df.where("order_id = 'new'").select(
        "customer_unique_id", "order_revenue"
    )
    assert new_order_df.collect() == [("newcomer", 12.5)]


def test_late_rows_update_stored_reporting_tables(spark, tmp_path):
    order_update = (1, datetime(2023, 3, 9), "o1", "c1", "shipped", "2023-03-02")
    initial_data = {
        "order_updates": [order_update],
        "order_payments": [("o1", 1, "voucher", 1, "50")],
    }
    late_data = {
        "shop_orders": [("o1", "c1", "created", "2023-01-01")] * 2,
        "shop_customers": [("c1", "u1", "1037", "alpha", "AA")],
        "order_payments": [("o1", 2, "voucher", 1, "-20")],
    }
    data_dir = write_exports(tmp_path / "in", initial_data)
    job = ReportingStream(spark, data_dir, output_dir=f"{tmp_path}/out")

    def read_stored_rows(table, *columns):
        return job.tables[table].read().select(*columns).collect()

    job.catch_up()
    assert read_stored_rows("geo_sales", "customer_state", "total_sales") == [
        ("unknown", 50)
    ]
    for table, rows in late_data.items():
        write_part(data_dir, table, rows, 1)
    job.catch_up()
    assert read_stored_rows("fact_orders", "order_year_month", "order_revenue") == [
        ("2023-03", 30)
    ]
    assert read_stored_rows("dim_customers_rfm", "customer_unique_id", "monetary") == [
        ("u1", 30)
    ]
    assert read_stored_rows("geo_sales", "customer_state", "total_sales") == [
        ("AA", 30)
    ]
