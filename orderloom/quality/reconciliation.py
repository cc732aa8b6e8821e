"""Reconciliation of the headline KPIs against the tables that dashboard tiles aggregate."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, when

from orderloom.functions.numbers import share, sum_or_zero
from orderloom.operators.summaries import (
    as_metric_rows,
    sales_by_state,
    with_state_churn,
)
from orderloom.plans.mart import Mart
from orderloom.settings import DEFAULT_SETTINGS, Settings

TOLERANCE = 0.0001

# The KPI that each check is expected to match.
EXPECTED_METRIC = {
    "state_sales": "total_sales",
    "customer_sales": "total_sales",
    "state_orders": "total_orders",
    "customer_rows": "unique_customers",
    "cohort_sizes": "unique_customers",
    "customer_churn": "churn_rate",
    "state_mean_churn": "churn_rate",
}


def reconcile_kpis(
    kpis: DataFrame, customers: DataFrame, cohorts: DataFrame, states: DataFrame
) -> DataFrame:
    """Return one row per check with the KPI value, the table's value and whether they match.

    A failed check is informational, not an error. Sales without an identified customer are missing
    from the customer table, and an unweighted mean of state churn rates ignores state size.
    """
    aggregates = [
        states.agg(
            sum_or_zero("total_sales").alias("state_sales"),
            sum_or_zero("total_orders").alias("state_orders"),
            avg("churn_rate").alias("state_mean_churn"),
        ),
        customers.agg(
            sum_or_zero("monetary").alias("customer_sales"),
            count("*").alias("customer_rows"),
            share("is_churned").alias("customer_churn"),
        ),
        cohorts.where("cohort_index = 0").agg(
            sum_or_zero("cohort_size").alias("cohort_sizes")
        ),
    ]
    actuals = reduce(DataFrame.unionByName, map(as_metric_rows, aggregates))
    checks = actuals.toDF("check_name", "actual").withColumn(
        "metric", _expected_metric()
    )
    expected, actual = col("value"), col("actual")
    is_match = coalesce(
        F.abs(expected - actual) < TOLERANCE, expected.eqNullSafe(actual)
    )
    return checks.join(kpis, "metric").select(
        "check_name", expected.alias("expected"), actual, is_match.alias("ok")
    )


def _expected_metric() -> Column:
    name = col("check_name")
    return coalesce(
        *(when(name == check, metric) for check, metric in EXPECTED_METRIC.items())
    )


def metric_reconciliation(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Check whether dashboard aggregates match the headline KPIs."""
    mart = Mart.open(spark, data_dir, settings).stage_sales().stage_buyers()
    states = with_state_churn(sales_by_state(mart.sales), mart.customer_values)
    return reconcile_kpis(mart.kpis, mart.customer_values, mart.cohorts, states)
