"""Intermediate results of the batch job, for tracing a metric back to its source data."""

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col

from orderloom.columns import (
    CITY,
    MONTH,
    CUSTOMER_UNIQUE_ID,
    PURCHASED_AT,
    SEGMENT,
    STATE,
)
from orderloom.functions.dates import timestamp_ntz_literal
from orderloom.functions.numbers import cast_decimals_to_double
from orderloom.functions.parsing import match_time_format
from orderloom.operators.cohorts import assign_cohorts
from orderloom.operators.customers import (
    METRIC_COLUMNS,
    SCORE_COLUMNS,
    VALUE_COLUMNS,
    compute_churn_status,
    earliest_sale,
    get_home_sort_column,
    filter_identified_sales,
)
from orderloom.operators.locations import address_points, compute_median_coordinates
from orderloom.operators.orders import parse_orders
from orderloom.operators.revenue import (
    REVENUE_COLUMNS,
    aggregate_items,
    aggregate_payments,
)
from orderloom.operators.scoring import MEASURES, RANK_COLUMNS, rank_customers
from orderloom.operators.summaries import churn_by_state, geocoded_sales_by_state
from orderloom.plans.mart import Mart
from orderloom.settings import DEFAULT_SETTINGS, SOURCE_ORDER, Settings
from orderloom.sources.staging import stage

YEAR_END = datetime(2023, 12, 31, 23, 59, 59)
# Year-first formats (with or without a Z suffix) are tried first, then day-first and month-first.
COMMON_TIME_FORMATS = (
    "yyyy-MM-dd HH:mm:ss",
    "yyyy-MM-ddTHH:mm:ss",
    "yyyy-MM-ddTHH:mm:ssZ",
    "yyyy-MM-dd",
    "dd/MM/yyyy HH:mm",
    "MM/dd/yyyy HH:mm",
)


def clean_orders(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Parse all five order timestamps and drop rows without a parseable purchase time."""
    mart = Mart.open(spark, data_dir, settings)
    mart.profile.report_dropped()
    return parse_orders(mart.exports["shop_orders"], settings)


def order_time_formats(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Parse orders with explicit time formats, adding the index of the one matching each purchase time.

    Falls back to ``COMMON_TIME_FORMATS`` if ``settings.time_formats`` is not set.
    """
    formats = settings.time_formats or COMMON_TIME_FORMATS
    mart = Mart.open(spark, data_dir, replace(settings, time_formats=formats))
    mart.profile.report_dropped()
    format_index = match_time_format(PURCHASED_AT, formats)
    orders = mart.exports["shop_orders"].withColumn("purchase_format", format_index)
    return parse_orders(orders, mart.settings)


def zip_centroids(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the exact median coordinates of each zip prefix."""
    geolocation = Mart.open(spark, data_dir, settings).exports["geolocation"]
    return compute_median_coordinates(address_points(geolocation, settings))


def item_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total price, total freight and their sum for each order that has items."""
    totals = aggregate_items(Mart.open(spark, data_dir).exports["order_items"])
    item_revenue = (col("items_total") + col("freight_total")).alias("item_revenue")
    return cast_decimals_to_double(totals.select("*", item_revenue))


def payment_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total paid, net of refunds, for each order that has payments."""
    return cast_decimals_to_double(
        aggregate_payments(Mart.open(spark, data_dir).exports["order_payments"])
    )


def order_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's item, freight and payment totals, and its reconciled revenue."""
    return cast_decimals_to_double(
        Mart.open(spark, data_dir).revenue.select(*REVENUE_COLUMNS)
    )


def valid_sales(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the fact rows that count as sales, the input to every customer and sales metric."""
    sales = Mart.open(spark, data_dir, settings).sales
    columns = (
        "order_id",
        CUSTOMER_UNIQUE_ID,
        "order_status",
        PURCHASED_AT,
        "order_revenue",
        STATE,
        CITY,
    )
    return cast_decimals_to_double(sales.select(*columns))


def snapshot_date(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the as-of timestamp used to compute recency and churn."""
    snapshot = coalesce(timestamp_ntz_literal(settings.snapshot), F.max(PURCHASED_AT))
    return Mart.open(spark, data_dir, settings).valid_orders.agg(
        snapshot.alias("snapshot")
    )


def customer_metrics(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each customer's first and last purchase, recency, frequency, spend, tenure and home location."""
    customers = Mart.open(spark, data_dir, settings).customer_values
    return cast_decimals_to_double(customers.select(*METRIC_COLUMNS))


def source_order_homes(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return customer home locations by source row order, flagging mismatches with the earliest sale."""
    mart = Mart.open(spark, data_dir, replace(settings, home_rule=SOURCE_ORDER))
    first_by_source = earliest_sale(
        STATE, CITY, by=get_home_sort_column(mart.purchases, mart.settings)
    )
    first_by_time = earliest_sale(STATE, CITY)
    home_differs = (first_by_source[STATE] != first_by_time[STATE]) | (
        first_by_source[CITY] != first_by_time[CITY]
    )
    home_columns = [
        first_by_source[name].alias(name) for name in ("order_id", STATE, CITY)
    ]
    return (
        filter_identified_sales(mart.purchases)
        .groupBy(CUSTOMER_UNIQUE_ID)
        .agg(*home_columns, home_differs.alias("home_differs"))
    )


def rfm_scores(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each customer's exact recency, frequency and monetary ranks, and the resulting scores."""
    customers = Mart.open(spark, data_dir, settings).customer_values
    ranked = rank_customers(stage(customers.select(CUSTOMER_UNIQUE_ID, *MEASURES)))
    return ranked.select(CUSTOMER_UNIQUE_ID, *RANK_COLUMNS, *SCORE_COLUMNS)


def rfm_segments(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each customer's RFM score code and segment, for use in campaign tools."""
    return Mart.open(spark, data_dir, settings).segments.select(
        CUSTOMER_UNIQUE_ID, "RFM_score", SEGMENT
    )


def churn_flag(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each customer's last purchase, recency and churn flag, using only orders and customers."""
    mart = Mart.open(spark, data_dir, settings)
    return compute_churn_status(mart.purchases, mart.snapshot, settings)


def customer_clv(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each customer's churn flag, and historical and projected lifetime value."""
    customers = Mart.open(spark, data_dir, settings).customer_values
    return customers.select(CUSTOMER_UNIQUE_ID, "recency_days", *VALUE_COLUMNS)


def customers_as_of(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the customer table as of ``settings.snapshot``, defaulting to the end of 2023."""
    snapshot_settings = replace(settings, snapshot=settings.snapshot or YEAR_END)
    return cast_decimals_to_double(
        Mart.open(spark, data_dir, snapshot_settings).customers
    )


def cohort_assignment(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each sale with its customer's cohort and month offset, for retention drill-downs."""
    columns = ("order_id", CUSTOMER_UNIQUE_ID, MONTH, "order_revenue")
    sales = stage(
        Mart.open(spark, data_dir, settings).sales.select(*columns, PURCHASED_AT)
    )
    return cast_decimals_to_double(
        assign_cohorts(sales).select(*columns, "cohort_month", "cohort_index")
    )


def state_sales(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the state table's sales metrics, grouped by each order's destination state."""
    mart = Mart.open(spark, data_dir, settings).stage_sales(located=True)
    return cast_decimals_to_double(geocoded_sales_by_state(mart.sales))


def state_churn(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the state table's churn rate, grouped by each customer's home state."""
    return churn_by_state(Mart.open(spark, data_dir, settings).customer_values)
