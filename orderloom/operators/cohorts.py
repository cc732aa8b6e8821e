"""Monthly cohorts: buyers grouped by the calendar month of their first purchase."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array_min, col, collect_set, count, explode, when

from orderloom.columns import CUSTOMER_UNIQUE_ID, PURCHASED_AT
from orderloom.distributed.joins import salted_join
from orderloom.functions.dates import month_label, month_number
from orderloom.functions.numbers import safe_divide, round_half_even
from orderloom.operators.customers import filter_identified_sales

# Cohort table schema.
COHORT_COLUMNS = {
    "cohort_month": "string",
    "cohort_index": "int",
    "n_customers": "bigint",
    "cohort_size": "bigint",
    "retention_rate": "double",
}


def collect_active_months(purchases: DataFrame) -> DataFrame:
    """Collect each buyer's distinct purchase ``months``. The date range bounds the array size."""
    by_buyer = filter_identified_sales(purchases).groupBy(CUSTOMER_UNIQUE_ID)
    return by_buyer.agg(collect_set(month_number(PURCHASED_AT)).alias("months"))


def count_cohort_customers(buyers: DataFrame) -> DataFrame:
    """Count the buyers from :func:`collect_active_months` per cohort and month offset."""
    cohort = array_min("months").alias("cohort")
    buyer_months = buyers.select(cohort, explode("months").alias("month"))
    return (
        buyer_months.groupBy("cohort", "month")
        .agg(count("*").alias("n_customers"))
        .select(
            month_label("cohort").alias("cohort_month"),
            (col("month") - col("cohort")).alias("cohort_index"),
            "n_customers",
        )
    )


def with_retention(cohort_counts: DataFrame) -> DataFrame:
    """Add the cohort size and retention rate for each cohort and month offset."""
    initial_count = when(col("cohort_index") == 0, col("n_customers"))
    cohort_size = F.max(initial_count).over(Window.partitionBy("cohort_month"))
    rate = round_half_even(safe_divide("n_customers", "cohort_size"), 4)
    return cohort_counts.withColumn("cohort_size", cohort_size).withColumn(
        "retention_rate", rate
    )


def cohort_table(purchases: DataFrame) -> DataFrame:
    """Compute retention per cohort and month offset. Months with no purchases are omitted."""
    return with_retention(count_cohort_customers(collect_active_months(purchases)))


def assign_cohorts(sales: DataFrame) -> DataFrame:
    """Add ``cohort_month`` and ``cohort_index`` to the staged sales that have a buyer ID."""
    identified_sales = filter_identified_sales(sales)
    month = month_number(PURCHASED_AT)
    cohorts = identified_sales.groupBy(CUSTOMER_UNIQUE_ID).agg(
        F.min(month).alias("cohort")
    )
    return (
        salted_join(
            identified_sales, cohorts, CUSTOMER_UNIQUE_ID, scatter_by="order_id"
        )
        .withColumns(
            {
                "cohort_month": month_label("cohort"),
                "cohort_index": month - col("cohort"),
            }
        )
        .drop("cohort")
    )
