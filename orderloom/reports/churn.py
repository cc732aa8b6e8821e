"""Churn reports: a consistent rate for dashboards, monthly history and churn window sensitivity."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    lag,
    lead,
    lit,
    when,
)

from orderloom.columns import CUSTOMER_UNIQUE_ID, PURCHASED_AT, SEGMENT, STATE
from orderloom.distributed.series import fill_gaps
from orderloom.functions.dates import month_label, month_number, add_days, year_month
from orderloom.functions.numbers import (
    safe_divide,
    round_half_even,
    sum_or_zero,
    sum_rounded_amounts,
)
from orderloom.functions.rfm import lifetime_value_if_active
from orderloom.operators.customers import compute_churn_status, filter_identified_sales
from orderloom.plans.mart import Mart
from orderloom.settings import DEFAULT_SETTINGS, Settings

CANDIDATE_WINDOWS = (30, 60, 90, 120, 180, 270, 365)


def count_churn(customers: DataFrame) -> DataFrame:
    """Return one row with the churned, active and total customer counts and the churn rate.

    For empty input, only the total is non-null.
    """
    is_churned = col("is_churned")
    counts = customers.agg(
        F.sum(is_churned.cast("int")).alias("churned_customers"),
        F.sum((~is_churned).cast("int")).alias("active_customers"),
        count("*").alias("total_customers"),
    )
    return counts.withColumn(
        "churn_rate", safe_divide("churned_customers", "total_customers")
    )


def churn_check(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Report the unrounded churn rate that every dashboard tile should match."""
    mart = Mart.open(spark, data_dir, settings)
    return count_churn(compute_churn_status(mart.purchases, mart.snapshot, settings))


def churn_cube(customers: DataFrame) -> DataFrame:
    """Compute churn for every combination of home state, segment and cohort; null means all values."""
    dimensions = (STATE, SEGMENT, "cohort_month")
    # Pre-aggregate at the finest grain so the cube expands groups instead of customer rows.
    counts = (
        customers.withColumn("cohort_month", year_month("first_purchase_date"))
        .groupBy(*dimensions)
        .agg(count("*").alias("buyers"), count_if("is_churned").alias("churned"))
    )
    return (
        counts.cube(*dimensions)
        .agg(
            F.sum("buyers").alias("n_customers"),
            F.sum("churned").alias("churned_customers"),
        )
        .withColumn("churn_rate", safe_divide("churned_customers", "n_customers"))
    )


def churn_by_slice(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Report the churn rate for every dashboard filter combination from a single customer table."""
    return churn_cube(Mart.open(spark, data_dir, settings).customers)


def churn_by_window(
    customers: DataFrame, windows: Sequence[int], settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute churn and total projected CLV per churn window, pre-aggregating by recency days."""
    by_recency = customers.groupBy("recency_days").agg(
        count("*").alias("buyers"),
        sum_rounded_amounts(
            round_half_even(lifetime_value_if_active(settings), 2)
        ).alias("value"),
    )
    is_churned = col("recency_days") > col("window_days")
    n_churned = sum_or_zero(when(is_churned, col("buyers")))
    return (
        by_recency.withColumn("window_days", explode(lit(sorted(set(windows)))))
        .groupBy("window_days")
        .agg(
            F.sum("buyers").alias("total_customers"),
            n_churned.alias("churned_customers"),
            safe_divide(n_churned, F.sum("buyers")).alias("churn_rate"),
            sum_or_zero(when(~is_churned, col("value")))
            .cast("double")
            .alias("total_clv_projected"),
        )
    )


def churn_window_sensitivity(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    windows: Sequence[int] = CANDIDATE_WINDOWS,
) -> DataFrame:
    """Report how the churn rate and projected CLV vary with the churn window."""
    return churn_by_window(
        Mart.open(spark, data_dir, settings).customer_values, windows, settings
    )


def churn_by_month(
    purchases: DataFrame, snapshot: Column, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute month-end churn with counts of new, newly churned and reactivated customers.

    The last month is evaluated as of the snapshot. Totals are running sums over each customer's
    few status transitions, which avoids generating a row per customer per month.
    """
    kinds = ("new_customers", "newly_churned", "reactivated")
    transitions = _compute_churn_transitions(purchases, snapshot, settings).groupBy(
        "month"
    )
    monthly_counts = transitions.agg(
        *(count_if(col("kind") == kind).alias(kind) for kind in kinds)
    )
    filled_counts = fill_gaps(
        monthly_counts, [], "month", last=month_number(snapshot), zero=kinds
    )
    cumulative_window = Window.orderBy("month")
    n_customers = F.sum("new_customers").over(cumulative_window)
    n_churned = F.sum(col("newly_churned") - col("reactivated")).over(cumulative_window)
    return filled_counts.select(
        month_label("month").alias("as_of_month"),
        n_customers.alias("total_customers"),
        n_churned.alias("churned_customers"),
        safe_divide(n_churned, n_customers).alias("churn_rate"),
        *kinds,
    )


def _compute_churn_transitions(
    purchases: DataFrame, snapshot: Column, settings: Settings
) -> DataFrame:
    """Return one row per customer status transition, with its ``kind`` and ``month`` number."""
    active_months = (
        filter_identified_sales(purchases)
        .groupBy(CUSTOMER_UNIQUE_ID, month_number(PURCHASED_AT).alias("visit"))
        .agg(add_days(F.max(PURCHASED_AT), settings.days_to_churn).alias("lapses_at"))
    )
    window = Window.partitionBy(CUSTOMER_UNIQUE_ID).orderBy("visit")
    active_month = col("visit")
    churn_month = col("lapse")
    prev_churn_month = lag("lapse").over(window)
    next_active_month = coalesce(
        lead(active_month).over(window), month_number(snapshot) + 1
    )
    is_churn_observed = (col("lapses_at") <= snapshot) & (
        month_number("lapses_at") < next_active_month
    )
    with_churn = active_months.withColumn(
        "lapse", when(is_churn_observed, month_number("lapses_at"))
    )

    # With a churn window under a month, a customer can reactivate and churn again between month ends.
    stays_churned = prev_churn_month.isNotNull() & churn_month.eqNullSafe(active_month)
    transitions = with_churn.select(
        when(lag(active_month).over(window).isNull(), active_month).alias(
            "new_customers"
        ),
        when(~stays_churned, churn_month).alias("newly_churned"),
        when(prev_churn_month.isNotNull() & ~stays_churned, active_month).alias(
            "reactivated"
        ),
    )
    return transitions.unpivot([], transitions.columns, "kind", "month").where(
        col("month").isNotNull()
    )


def monthly_churn_history(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Report churn as of each month end."""
    mart = Mart.open(spark, data_dir, settings)
    return churn_by_month(mart.purchases, mart.snapshot, settings)
