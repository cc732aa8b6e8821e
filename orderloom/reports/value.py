"""Reports on high-value customers and the accuracy of customer lifetime value (CLV) projections."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, desc, expr

from orderloom.columns import CUSTOMER_UNIQUE_ID, SEGMENT, STATE
from orderloom.distributed.ranking import rank_rows, select_top_k
from orderloom.functions.dates import add_days
from orderloom.functions.numbers import cast_decimals_to_double, safe_divide
from orderloom.functions.rfm import DAYS_PER_YEAR
from orderloom.operators.customers import (
    VALUE_COLUMNS,
    filter_identified_sales,
    split_totals_at_cutoff,
    with_customer_metrics,
)
from orderloom.operators.scoring import with_rfm_scores
from orderloom.plans.mart import Mart
from orderloom.settings import DEFAULT_SETTINGS, Settings
from orderloom.sources.staging import stage


def top_customers_by_value(
    customers: DataFrame, k: int, by: str = "CLV_historical"
) -> DataFrame:
    """Return the ``k`` customers with the highest values in column ``by``."""
    top_k = select_top_k(customers, k, [desc(by), CUSTOMER_UNIQUE_ID])
    return top_k.select(
        "position", CUSTOMER_UNIQUE_ID, STATE, SEGMENT, "frequency", *VALUE_COLUMNS
    )


def top_customers(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    k: int = 100,
) -> DataFrame:
    """Report the top ``k`` customers by total spend."""
    return top_customers_by_value(Mart.open(spark, data_dir, settings).customers, k)


def top_churned_customers_by_state(customers: DataFrame, k: int) -> DataFrame:
    """Return each home state's top ``k`` churned customers by spend, most recent first on ties."""
    sort_keys = [desc("CLV_historical"), "recency_days", CUSTOMER_UNIQUE_ID]
    top_k = select_top_k(customers.where("is_churned"), k, sort_keys, STATE)
    return top_k.select(
        STATE, "position", CUSTOMER_UNIQUE_ID, SEGMENT, "recency_days", "CLV_historical"
    )


def winback_targets(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    k: int = 100,
) -> DataFrame:
    """Report the customers to target in each state's win-back campaign."""
    return top_churned_customers_by_state(
        Mart.open(spark, data_dir, settings).customers, k
    )


def revenue_by_percentile(sales: DataFrame) -> DataFrame:
    """Compute revenue and cumulative share per customer percentile, ranked by descending spend."""
    spend = stage(
        filter_identified_sales(sales)
        .groupBy(CUSTOMER_UNIQUE_ID)
        .agg(F.sum("order_revenue").alias("monetary"))
    )
    ranked = rank_rows(
        spend.withColumn("negated", -col("monetary")),
        [],
        ["negated", CUSTOMER_UNIQUE_ID],
    )
    percentile = expr("(100 * rank + group_size - 1) div group_size").cast("int")
    buckets = ranked.groupBy(percentile.alias("top_percent")).agg(
        count("*").alias("n_customers"),
        F.sum("monetary").alias("revenue"),
        F.min("monetary").alias("min_monetary"),
    )
    cumulative_revenue = F.sum("revenue").over(Window.orderBy("top_percent"))
    total_revenue = F.sum("revenue").over(Window.partitionBy())
    return cast_decimals_to_double(
        buckets.withColumn(
            "cumulative_share", safe_divide(cumulative_revenue, total_revenue)
        )
    )


def revenue_concentration(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Report the share of revenue generated by the top customer percentiles."""
    return revenue_by_percentile(Mart.open(spark, data_dir, settings).sales)


def backtest_clv(
    sales: DataFrame, snapshot: Column, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Score customers one churn window before the snapshot and compare forecast to actual revenue."""
    cutoff = add_days(snapshot, -settings.days_to_churn)
    totals = stage(split_totals_at_cutoff(sales, cutoff).where(col("frequency") > 0))
    scored_customers = with_rfm_scores(with_customer_metrics(totals, cutoff, settings))
    lifespan_days = settings.lifespan_years * DAYS_PER_YEAR
    forecast = col("CLV_projected") * settings.days_to_churn / lifespan_days
    return scored_customers.groupBy(SEGMENT, "is_churned").agg(
        count("*").alias("n_customers"),
        count_if(col("later_orders") > 0).alias("returned_customers"),
        F.sum("later_revenue").cast("double").alias("actual_revenue"),
        F.sum(forecast).alias("forecast_revenue"),
        avg(F.abs(forecast - col("later_revenue").cast("double"))).alias(
            "mean_abs_error"
        ),
    )


def clv_backtest(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Report how well the churn rule and CLV formula predicted actual customer behavior."""
    mart = Mart.open(spark, data_dir, settings)
    return backtest_clv(mart.sales, mart.snapshot, settings)
