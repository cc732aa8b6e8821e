"""Order fulfilment reports: approval, payment and delivery."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    isnotnull,
    percentile,
    when,
)

from orderloom.columns import MONTH, CUSTOMER_UNIQUE_ID, PURCHASED_AT, STATE
from orderloom.distributed.joins import NO_HOT_KEYS, salted_join
from orderloom.functions.dates import day_number, full_days_between, year_month
from orderloom.functions.numbers import (
    cast_decimals_to_double,
    safe_divide,
    share,
    sum_or_zero,
)
from orderloom.functions.parsing import parse_amount_or_zero
from orderloom.operators.customers import (
    earliest_sale,
    filter_identified_sales,
    with_recency,
)
from orderloom.operators.fact import with_revenue
from orderloom.operators.orders import deduplicate_orders
from orderloom.plans.mart import Mart
from orderloom.settings import DEFAULT_SETTINGS, Settings

DELIVERED_AT = "order_delivered_customer_date"
ESTIMATED_DELIVERY_AT = "order_estimated_delivery_date"


def _was_delivered() -> Column:
    """Flag delivered orders. A delivery dated before its purchase is a data error and does not count."""
    return col(DELIVERED_AT) >= col(PURCHASED_AT)


def _was_delivered_late() -> Column:
    """Flag orders delivered after the estimated calendar day; null if unknown."""
    return when(
        _was_delivered(), day_number(DELIVERED_AT) > day_number(ESTIMATED_DELIVERY_AT)
    )


def funnel_by_month(orders: DataFrame, revenue: DataFrame) -> DataFrame:
    """Compute monthly order counts per funnel step and revenue lost to canceled or unavailable orders."""
    status = col("order_status")
    steps = {
        "n_approved": isnotnull("order_approved_at"),
        "n_shipped": isnotnull("order_delivered_carrier_date"),
        "n_delivered": isnotnull(DELIVERED_AT),
        "n_valid": col("is_valid_sale"),
        "n_canceled": status == "canceled",
        "n_unavailable": status == "unavailable",
    }
    flagged = deduplicate_orders(orders.withColumns(steps), PURCHASED_AT, *steps)
    lost_revenue = when(col("n_canceled") | col("n_unavailable"), col("order_revenue"))
    return (
        with_revenue(flagged, revenue, repeated_orders=NO_HOT_KEYS)
        .groupBy(year_month(PURCHASED_AT).alias(MONTH))
        .agg(
            count("*").alias("n_placed"),
            *(count_if(step).alias(step) for step in steps),
            sum_or_zero(lost_revenue).cast("double").alias("lost_revenue"),
        )
    )


def order_status_funnel(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Report the monthly order funnel from purchase to delivery, including lost revenue."""
    mart = Mart.open(spark, data_dir, settings)
    return funnel_by_month(mart.orders, mart.revenue)


def delivery_times(purchases: DataFrame) -> DataFrame:
    """Compute the late rate and exact percentiles of delivery days per state and purchase month.

    Percentiles are computed from a histogram of delivery days, whose size is bounded by the date range.
    """
    days = full_days_between(PURCHASED_AT, DELIVERED_AT)
    histogram = (
        purchases.where(_was_delivered())
        .groupBy(
            STATE, MONTH, days.alias("days"), _was_delivered_late().alias("is_late")
        )
        .agg(count_distinct("order_id").alias("deliveries"))
    )
    n_late = sum_or_zero(when(col("is_late"), col("deliveries")))
    percentiles = percentile("days", [0.5, 0.9], col("deliveries"))
    return histogram.groupBy(STATE, MONTH).agg(
        F.sum("deliveries").alias("n_delivered"),
        n_late.alias("n_late"),
        safe_divide(n_late, F.sum("deliveries")).alias("late_rate"),
        percentiles[0].alias("median_days"),
        percentiles[1].alias("p90_days"),
    )


def delivery_performance(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Report delivery times and late delivery rates by state and month."""
    return delivery_times(Mart.open(spark, data_dir, settings).purchases)


def churn_by_first_delivery(
    purchases: DataFrame, snapshot: Column, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute repeat purchase and churn rates by cohort month and first delivery outcome."""
    outcome = (
        when(_was_delivered_late(), "late")
        .when(~_was_delivered_late(), "on_time")
        .otherwise("unknown")
    )
    customers = (
        filter_identified_sales(purchases)
        .groupBy(CUSTOMER_UNIQUE_ID)
        .agg(
            earliest_sale(outcome.alias("outcome"))["outcome"].alias("first_delivery"),
            F.min(PURCHASED_AT).alias("first_purchase_date"),
            F.max(PURCHASED_AT).alias("last_purchase_date"),
        )
    )
    return (
        with_recency(customers, snapshot, settings)
        .groupBy(
            year_month("first_purchase_date").alias("cohort_month"), "first_delivery"
        )
        .agg(
            count("*").alias("n_customers"),
            share(col("last_purchase_date") > col("first_purchase_date")).alias(
                "repeat_rate"
            ),
            share("is_churned").alias("churn_rate"),
        )
    )


def late_delivery_churn(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compare repeat purchase and churn rates after late and on-time first deliveries."""
    mart = Mart.open(spark, data_dir, settings)
    return churn_by_first_delivery(mart.purchases, mart.snapshot, settings)


def payments_by_type(
    valid_orders: DataFrame, payments: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Aggregate amounts, refunds and installments for valid orders by month and payment type."""
    amount = col("amount")
    installments = col("payment_installments")
    parsed_payments = payments.withColumn(
        "amount", parse_amount_or_zero("payment_value")
    )
    unique_orders = deduplicate_orders(valid_orders, PURCHASED_AT)
    return cast_decimals_to_double(
        salted_join(parsed_payments, unique_orders, "order_id", scatter_by="amount")
        .fillna(settings.unknown_label, ["payment_type"])
        .groupBy(year_month(PURCHASED_AT).alias(MONTH), "payment_type")
        .agg(
            count("*").alias("n_payments"),
            count_distinct("order_id").alias("n_orders"),
            F.sum(amount).alias("net_amount"),
            sum_or_zero(when(amount < 0, -amount)).alias("refunded"),
            avg(when(installments >= 1, installments)).alias("avg_installments"),
        )
    )


def payment_mix(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Report monthly sales by payment type."""
    mart = Mart.open(spark, data_dir, settings)
    return payments_by_type(mart.valid_orders, mart.exports["order_payments"], settings)
