"""Reports on sales over time."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    coalesce,
    col,
    count_distinct,
    date_from_unix_date,
    grouping_id,
    isnull,
    lit,
    when,
)

from orderloom.columns import MONTH, CUSTOMER_UNIQUE_ID, PURCHASED_AT, SEGMENT, STATE
from orderloom.distributed.joins import salted_join
from orderloom.distributed.series import fill_gaps
from orderloom.functions.dates import (
    day_number,
    month_number,
    timestamp_ntz_literal,
    full_days_between,
)
from orderloom.functions.numbers import (
    cast_decimals_to_double,
    safe_divide,
    sum_or_zero,
)
from orderloom.functions.rfm import is_churned
from orderloom.operators.customers import aggregate_purchase_days
from orderloom.operators.summaries import sales_aggregates
from orderloom.plans.mart import Mart
from orderloom.settings import DEFAULT_SETTINGS, Settings

UNIDENTIFIED_LABEL = "unidentified"
CARD_METRICS = (
    "total_sales",
    "churn_rate",
    "average_order_value",
    "unique_customers",
    "avg_clv_historical",
    "avg_clv_projected",
)


def pivot_kpi_cards(kpis: DataFrame) -> DataFrame:
    """Pivot the KPI table into a single row with one column per metric in ``CARD_METRICS``."""
    cards = kpis.groupBy().pivot("metric", list(CARD_METRICS)).agg(F.max("value"))
    return cards.withColumn("unique_customers", col("unique_customers").cast("long"))


def kpi_cards(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the metrics for the dashboard's KPI cards."""
    return pivot_kpi_cards(Mart.open(spark, data_dir, settings).kpis)


def sales_by_month(sales: DataFrame) -> DataFrame:
    """Aggregate sales by month, with growth over the previous calendar month if it had sales."""
    previous_month_window = Window.orderBy(month_number(MONTH)).rangeBetween(-1, -1)
    previous_sales = F.sum("total_sales").over(previous_month_window)
    monthly_totals = sales.groupBy(MONTH).agg(*sales_aggregates())
    return cast_decimals_to_double(
        monthly_totals.withColumns(
            {
                "avg_order_value": safe_divide("total_sales", "total_orders"),
                "growth": safe_divide(
                    col("total_sales") - previous_sales, previous_sales
                ),
            }
        )
    )


def monthly_sales(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Report monthly sales, orders, customers and average order value."""
    return sales_by_month(Mart.open(spark, data_dir, settings).sales)


def sales_by_period(sales: DataFrame) -> DataFrame:
    """Roll up sales by month, year and grand total, counting distinct customers at each level."""
    level = lit(["total", "year", "month"])[2 - bit_count(grouping_id())]
    period_totals = sales.rollup("order_year", "order_month").agg(
        level.alias("level"), *sales_aggregates()
    )
    other_columns = [name for name in period_totals.columns if name != "level"]
    avg_order_value = safe_divide("total_sales", "total_orders").alias(
        "avg_order_value"
    )
    return cast_decimals_to_double(
        period_totals.select("level", *other_columns, avg_order_value)
    )


def sales_drilldown(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Report total sales with a drilldown by year and month."""
    return sales_by_period(Mart.open(spark, data_dir, settings).sales)


def daily_totals(sales: DataFrame) -> DataFrame:
    """Aggregate revenue and distinct orders by state and ``day`` number, for days with sales."""
    return sales.groupBy(STATE, day_number(PURCHASED_AT).alias("day")).agg(
        F.sum("order_revenue").alias("total_sales"),
        count_distinct("order_id").alias("total_orders"),
    )


def sales_by_day(sales: DataFrame, start: Column, end: Column) -> DataFrame:
    """Compute zero-filled daily sales per state from ``start`` to ``end``, with rolling totals."""
    metric_columns = ["total_sales", "total_orders"]
    filled_days = fill_gaps(
        daily_totals(sales),
        [STATE],
        "day",
        first=day_number(start),
        last=day_number(end),
        zero=metric_columns,
    )
    state_window = Window.partitionBy(STATE).orderBy("day")
    rolling_totals = [
        F.sum("total_sales")
        .over(state_window.rowsBetween(1 - n_days, 0))
        .alias(f"sales_{n_days}d")
        for n_days in (7, 28)
    ]
    sale_date = date_from_unix_date("day").alias("sale_date")
    return cast_decimals_to_double(
        filled_days.select(STATE, sale_date, *metric_columns, *rolling_totals)
    )


def daily_sales_trend(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Report daily sales per state with rolling 7-day and 28-day totals, for monitoring."""
    mart = Mart.open(spark, data_dir, settings)
    return sales_by_day(
        mart.sales, timestamp_ntz_literal(mart.profile.earliest_sale), mart.snapshot
    )


def sales_by_month_and_segment(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Aggregate staged sales by month and current segment, with a subtotal for churned customers."""
    customer_segments = customers.select(CUSTOMER_UNIQUE_ID, SEGMENT, "is_churned")
    enriched_sales = salted_join(
        sales, customer_segments, CUSTOMER_UNIQUE_ID, "left", scatter_by="order_id"
    )
    total_sales, *counts = sales_aggregates()
    churned_sales = sum_or_zero(when(col("is_churned"), col("order_revenue"))).alias(
        "churned_sales"
    )
    grouped_sales = enriched_sales.fillna(UNIDENTIFIED_LABEL, [SEGMENT]).groupBy(
        MONTH, SEGMENT
    )
    return cast_decimals_to_double(
        grouped_sales.agg(total_sales, churned_sales, *counts)
    )


def segment_monthly_sales(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Report monthly sales by current customer segment."""
    mart = Mart.open(spark, data_dir, settings).stage_sales()
    return sales_by_month_and_segment(mart.sales, mart.segments)


def sales_by_buyer_type(
    sales: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Aggregate staged sales by month and buyer type: new, returning, reactivated or unidentified.

    Only a customer's first purchase time of a day can start an activity period, so those timestamps
    are found in the daily aggregates and joined back. All other identified sales count as returning.
    """
    is_first_purchase = col("previous_at").isNull()
    had_churned = is_churned(full_days_between("previous_at", "first_at"), settings)
    activity_starts = (
        aggregate_purchase_days(sales)
        .where(is_first_purchase | had_churned)
        .select(
            CUSTOMER_UNIQUE_ID,
            col("first_at").alias(PURCHASED_AT),
            when(is_first_purchase, "new").otherwise("reactivated").alias("opening"),
        )
    )
    enriched_sales = salted_join(
        sales,
        activity_starts,
        [CUSTOMER_UNIQUE_ID, PURCHASED_AT],
        "left",
        scatter_by="order_id",
    )
    buyer_type = coalesce(
        "opening",
        when(isnull(CUSTOMER_UNIQUE_ID), UNIDENTIFIED_LABEL),
        lit("returning"),
    )
    grouped_sales = enriched_sales.groupBy(MONTH, buyer_type.alias("buyer_type"))
    return cast_decimals_to_double(grouped_sales.agg(*sales_aggregates()))


def new_vs_returning_sales(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Report monthly sales from new, returning and reactivated customers."""
    return sales_by_buyer_type(
        Mart.open(spark, data_dir, settings).stage_sales().sales, settings
    )
