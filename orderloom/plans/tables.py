"""Build and write individual reporting tables.

Each job writes its table under ``output_dir``, overwriting existing output, and returns the written
rows. Without ``output_dir``, it uses a temporary directory that lasts for the application's lifetime.
"""

from pyspark.sql import DataFrame, SparkSession

from orderloom.columns import PURCHASED_AT
from orderloom.functions.numbers import cast_decimals_to_double
from orderloom.operators.fact import FACT_COLUMNS
from orderloom.plans.mart import (
    SUMMARY_TABLES,
    Mart,
    get_partition_columns,
    publishing_order,
)
from orderloom.settings import DEFAULT_SETTINGS, Settings
from orderloom.sources.csv_files import read_csv
from orderloom.sources.sinks import publish_table, write_table
from orderloom.sources.staging import resolve_output_path


def fact_orders(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Publish all timestamped orders with customer, revenue, location, valid-sale flag and date parts."""
    mart = Mart.open(spark, data_dir, settings)
    mart.profile.report_dropped()
    return _publish_mart_table(mart, "fact_orders", output_dir)


def dim_customers_rfm(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Publish each customer's metrics, quintile scores, segment, churn flag and lifetime values."""
    return _publish_mart_table(
        Mart.open(spark, data_dir, settings), "dim_customers_rfm", output_dir
    )


def cohort_retention(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Publish monthly customer retention by first-purchase month."""
    return _publish_mart_table(
        Mart.open(spark, data_dir, settings), "cohort_table", output_dir
    )


def geo_sales(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Publish sales, orders, customers, coordinates, average order value and churn rate per state."""
    return _publish_mart_table(
        Mart.open(spark, data_dir, settings), "geo_sales", output_dir
    )


def kpi_summary(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Publish the eight KPIs used to validate dashboard tiles."""
    return _publish_mart_table(
        Mart.open(spark, data_dir, settings), "kpi_summary", output_dir
    )


def export_fact_csv(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Export the order fact table to CSV and read it back as a dashboard tool would load it."""
    path = resolve_output_path(spark, output_dir, "fact_orders")
    write_table(Mart.open(spark, data_dir, settings).fact, path, "csv")
    type_overrides = {
        "is_valid_sale": "string",
        PURCHASED_AT: "string",
        "order_revenue": "double",
    }
    return read_csv(spark, path, FACT_COLUMNS | type_overrides, missing_tokens=())


def _publish_mart_table(mart: Mart, name: str, output_dir: str | None) -> DataFrame:
    table = mart.table(name)
    if name in SUMMARY_TABLES:
        table = table.orderBy(publishing_order(name))
    return cast_decimals_to_double(
        publish_table(table, name, output_dir, get_partition_columns(name))
    )
