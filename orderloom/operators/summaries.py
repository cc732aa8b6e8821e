"""State-level sales aggregations and summary KPIs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit, percentile, when

from orderloom.columns import CUSTOMER_UNIQUE_ID, STATE
from orderloom.functions.numbers import (
    TOTAL_TYPE,
    safe_divide,
    round_half_even,
    share,
    sum_or_zero,
    sum_rounded_amounts,
)
from orderloom.settings import DEFAULT_SETTINGS, Settings

# Schemas of the state and KPI tables.
STATE_COLUMNS = {
    STATE: "string",
    "total_sales": TOTAL_TYPE,
    "total_orders": "bigint",
    "unique_customers": "bigint",
    "avg_lat": "double",
    "avg_lng": "double",
    "avg_order_value": "double",
    "churn_rate": "double",
}
KPI_COLUMNS = {"metric": "string", "value": "double"}

# KPI names, in output order.
KPI_METRICS = (
    "total_sales",
    "total_orders",
    "unique_customers",
    "average_order_value",
    "churn_rate",
    "avg_clv_historical",
    "avg_clv_projected",
    "churn_window_days",
)
_AXES = ("lat", "lng")


def sales_aggregates() -> list[Column]:
    """Return aggregates for revenue (including duplicate rows), distinct orders and distinct customers."""
    return [
        sum_or_zero("order_revenue").alias("total_sales"),
        count_distinct("order_id").alias("total_orders"),
        count_distinct(CUSTOMER_UNIQUE_ID).alias("unique_customers"),
    ]


def sales_by_state(sales: DataFrame) -> DataFrame:
    """Aggregate revenue, orders, customers and average order value by the state of each sale."""
    avg_order_value = round_half_even(safe_divide("total_sales", "total_orders"), 2)
    return (
        sales.groupBy(STATE)
        .agg(*sales_aggregates())
        .withColumn("avg_order_value", avg_order_value)
    )


def compute_state_coordinates(
    geocoded_sales: DataFrame, *sum_columns: str
) -> DataFrame:
    """Compute median sale coordinates (``avg_lat``, ``avg_lng``) and ``sum_columns`` totals per state.

    Sales are geocoded by zip prefix, so they are pre-aggregated by coordinates. Each state's
    median then uses one weighted row per prefix, regardless of sales volume.
    """
    sums = [F.sum(name).alias(name) for name in sum_columns]
    location_totals = geocoded_sales.groupBy(STATE, *_AXES).agg(
        count("*").alias("n_sales"), *sums
    )
    medians = (
        percentile(axis, 0.5, col("n_sales")).alias(f"avg_{axis}") for axis in _AXES
    )
    return location_totals.groupBy(STATE).agg(*medians, *sums)


def geocoded_sales_by_state(geocoded_sales: DataFrame) -> DataFrame:
    """Build the state table without the churn rate."""
    states = sales_by_state(geocoded_sales).join(
        compute_state_coordinates(geocoded_sales), STATE
    )
    return states.select([name for name in STATE_COLUMNS if name in states.columns])


def churn_by_state(customers: DataFrame) -> DataFrame:
    """Compute the customer churn rate by home state."""
    return customers.groupBy(STATE).agg(
        round_half_even(share("is_churned"), 4).alias("churn_rate")
    )


def with_state_churn(states: DataFrame, customers: DataFrame) -> DataFrame:
    """Add each state's ``churn_rate``, which is null if no customer has it as their home state."""
    return states.join(churn_by_state(customers), STATE, "left")


def build_kpi_table(
    orders: DataFrame, customer_totals: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Build one row per metric in ``KPI_METRICS``. For empty input, totals are 0 and ratios are null.

    Args:
        orders: Rows with the ``order_id`` of every sale.
        customer_totals: Per-customer totals and metrics, including the row for sales with a null
            unique customer ID.
    """
    is_identified = col(CUSTOMER_UNIQUE_ID).isNotNull()
    n_customers = count(CUSTOMER_UNIQUE_ID)

    def average_per_customer(column: str) -> Column:
        return round_half_even(
            safe_divide(
                sum_rounded_amounts(when(is_identified, col(column))), n_customers
            ),
            2,
        )

    order_kpis = orders.agg(count_distinct("order_id").alias("total_orders"))
    customer_kpis = customer_totals.agg(
        sum_or_zero("monetary").alias("total_sales"),
        n_customers.alias("unique_customers"),
        round_half_even(share(when(is_identified, col("is_churned"))), 4).alias(
            "churn_rate"
        ),
        average_per_customer("CLV_historical").alias("avg_clv_historical"),
        average_per_customer("CLV_projected").alias("avg_clv_projected"),
        lit(settings.churn_window_days).alias("churn_window_days"),
    )
    partial_kpis = order_kpis.unionByName(customer_kpis, allowMissingColumns=True)
    combined_kpis = partial_kpis.agg(
        *(F.max(name).alias(name) for name in partial_kpis.columns)
    )
    avg_order_value = round_half_even(safe_divide("total_sales", "total_orders"), 2)
    metrics = combined_kpis.withColumn("average_order_value", avg_order_value).select(
        *KPI_METRICS
    )
    return as_metric_rows(metrics)


def as_metric_rows(figures: DataFrame) -> DataFrame:
    """Unpivot a single row of metrics into ``metric`` and ``value`` columns."""
    double_columns = [col(name).cast("double").alias(name) for name in figures.columns]
    return figures.select(double_columns).unpivot(
        [], figures.columns, "metric", "value"
    )
