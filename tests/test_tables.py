"""Tests for the output and logging of single-table jobs, and for operators on typed input."""

import logging

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, substring, when

from orderloom import Mart, Settings
from orderloom.columns import CUSTOMER_UNIQUE_ID, PURCHASED_AT, STATE
from orderloom.functions.numbers import cast_decimals_to_double
from orderloom.operators.customers import customer_totals
from orderloom.plans.tables import (
    cohort_retention,
    dim_customers_rfm,
    fact_orders,
    geo_sales,
)
from orderloom.quality.strict import validated_orders
from orderloom.sources.exports import ExportFolder
from tests.comparing import assert_matches_definition
from tests.marketplaces import build_small_shop_rows, write_exports


@pytest.fixture
def messages(caplog):
    with caplog.at_level(logging.INFO, logger="orderloom"):
        yield caplog


def read_stored_column(table_path, column):
    return pq.read_table(table_path)[column].to_pylist()


def test_fact_job_logs_dropped_order_count(spark, corner_shop, tmp_path, messages):
    fact_orders(spark, corner_shop, output_dir=str(tmp_path))
    assert "Dropped 1 of 15 order rows" in messages.text
    assert len(read_stored_column(tmp_path / "fact_orders", "order_id")) == 14


def test_rerun_overwrites_table(spark, corner_shop, tmp_path, messages):
    dim_customers_rfm(spark, corner_shop, output_dir=str(tmp_path))
    dim_customers_rfm(
        spark, corner_shop, Settings(valid_statuses=("approved",)), str(tmp_path)
    )
    assert "Snapshot: 2017-01-10 00:00:00" in messages.text
    assert read_stored_column(tmp_path / "dim_customers_rfm", CUSTOMER_UNIQUE_ID) == [
        "u5"
    ]
    assert read_stored_column(tmp_path / "dim_customers_rfm", "RFM_score") == ["511"]


def test_small_tables_are_written_sorted(spark, small_shop, tmp_path):
    cohort_retention(spark, small_shop, output_dir=str(tmp_path))
    months, offsets = (
        read_stored_column(tmp_path / "cohort_table", f"cohort_{suffix}")
        for suffix in ("month", "index")
    )
    assert list(zip(months, offsets)) == sorted(zip(months, offsets))
    geo_sales(spark, small_shop, output_dir=str(tmp_path))
    sales = read_stored_column(tmp_path / "geo_sales", "total_sales")
    assert sales == sorted(sales, reverse=True)


def test_churn_rate_is_null_for_state_without_resident_customers(spark, tmp_path):
    tables = build_small_shop_rows()
    tables["shop_orders"] = tables["shop_orders"][:3]
    states_df = geo_sales(spark, write_exports(tmp_path, tables))
    assert dict(states_df.select(STATE, "churn_rate").collect()) == {
        "AA": 0.0,
        "BB": None,
    }


def test_quarantine_preserves_raw_values(spark, corner_shop, tmp_path):
    validated_orders(spark, corner_shop, output_dir=str(tmp_path))
    quarantine_path = tmp_path / "quarantined_orders"
    assert dict(
        zip(
            read_stored_column(quarantine_path, "verdict"),
            read_stored_column(quarantine_path, PURCHASED_AT),
        )
    ) == {
        "bad_time": "not-a-date",
        "no_customer": "2018-06-01 00:00:00",
    }
    assert (
        len(read_stored_column(tmp_path / "accepted_orders", CUSTOMER_UNIQUE_ID)) == 13
    )


def test_home_location_can_be_selected_by_sequence_column(spark, corner_shop):
    sequence = when(col("order_id") == "o02", 1).otherwise(2)
    sales_df = Mart.open(spark, corner_shop).sales.withColumn("sequence", sequence)
    home_states = dict(
        customer_totals(sales_df, home_by="sequence")
        .select(CUSTOMER_UNIQUE_ID, STATE)
        .collect()
    )
    assert home_states["u1"] == "BB"


def test_mart_accepts_typed_ids_timestamps_and_amounts(
    spark, corner_shop, either_scale
):
    typed_columns = {
        "order_id": substring("order_id", 2, 9).cast("long"),
        CUSTOMER_UNIQUE_ID: substring(CUSTOMER_UNIQUE_ID, 2, 9).cast("long"),
        PURCHASED_AT: col(PURCHASED_AT).try_cast("timestamp_ntz"),
        "payment_value": col("payment_value").cast("double"),
        "customer_zip_code_prefix": col("customer_zip_code_prefix").cast("int"),
    }
    exports = {
        name: df.withColumns(
            {
                column: typed_columns[column]
                for column in typed_columns.keys() & df.columns
            }
        )
        for name, df in ExportFolder(spark, corner_shop).items()
    }
    mart = Mart(exports)
    assert_matches_definition(
        cast_decimals_to_double(mart.states), corner_shop, "geo_sales"
    )
    scores = dict(mart.customers.select(CUSTOMER_UNIQUE_ID, "RFM_score").collect())
    assert scores == dict(
        enumerate(["555", "314", "211", "422", "131", "155", "543"], 1)
    )
