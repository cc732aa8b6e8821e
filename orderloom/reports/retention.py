"""Customer retention and repeat purchase reports."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    first,
    format_string,
    inline,
    isnull,
    lead,
    lit,
    percentile,
    product,
    struct,
    when,
)

from orderloom.columns import CUSTOMER_UNIQUE_ID, PURCHASED_AT, STATE
from orderloom.distributed.series import fill_gaps
from orderloom.functions.dates import month_label, month_number, full_days_between
from orderloom.functions.numbers import (
    cast_decimals_to_double,
    safe_divide,
    sum_or_zero,
)
from orderloom.functions.rfm import is_churned
from orderloom.operators.customers import (
    earliest_sale,
    get_home_sort_column,
    filter_identified_sales,
    aggregate_purchase_days,
)
from orderloom.plans.mart import Mart
from orderloom.settings import DEFAULT_SETTINGS, Settings


def retention_matrix(cohorts: DataFrame, last_index: int) -> DataFrame:
    """Pivot cohort retention rates into one ``mN`` column per month offset, null where missing."""
    offset_columns = [f"m{index}" for index in range(last_index + 1)]
    labeled_cohorts = cohorts.withColumn("offset", format_string("m%d", "cohort_index"))
    return (
        labeled_cohorts.groupBy("cohort_month")
        .pivot("offset", offset_columns)
        .agg(F.max("retention_rate"))
    )


def cohort_heatmap(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    last_index: int = 24,
) -> DataFrame:
    """Build the retention heatmap, with one row per cohort and one column per month offset."""
    return retention_matrix(Mart.open(spark, data_dir, settings).cohorts, last_index)


def pooled_retention(cohorts: DataFrame, snapshot: Column) -> DataFrame:
    """Divide active customers per month offset by the total size of cohorts old enough to reach it.

    An unweighted mean of cohort rates would give very small cohorts too much influence.
    """
    cohort_age = month_number(snapshot) - month_number("cohort_month")
    filled_cohorts = fill_gaps(
        cohorts, ["cohort_month"], "cohort_index", last=cohort_age, zero=["n_customers"]
    )
    return (
        filled_cohorts.groupBy("cohort_index")
        .agg(
            F.sum("n_customers").alias("active"), F.sum("cohort_size").alias("eligible")
        )
        .withColumn("rate", safe_divide("active", "eligible"))
    )


def retention_decay(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Report the retention curve pooled across all cohorts."""
    mart = Mart.open(spark, data_dir, settings)
    return pooled_retention(mart.cohorts, mart.snapshot)


def revenue_by_cohort(sales: DataFrame, snapshot: Column) -> DataFrame:
    """Compute each cohort's monthly, cumulative and per-customer revenue up to the snapshot."""
    customer_months = (
        filter_identified_sales(sales)
        .groupBy(CUSTOMER_UNIQUE_ID, month_number(PURCHASED_AT).alias("month"))
        .agg(F.sum("order_revenue").alias("revenue"))
        .withColumn(
            "cohort", F.min("month").over(Window.partitionBy(CUSTOMER_UNIQUE_ID))
        )
    )
    cohort_months = customer_months.groupBy("cohort", "month").agg(
        count("*").alias("buyers"), F.sum("revenue").alias("revenue")
    )
    filled_months = fill_gaps(
        cohort_months,
        ["cohort"],
        "month",
        last=month_number(snapshot),
        zero=["revenue"],
    )
    cumulative_window = Window.partitionBy("cohort").orderBy("month")
    revenue_curve = filled_months.select(
        month_label("cohort").alias("cohort_month"),
        (col("month") - col("cohort")).alias("cohort_index"),
        first("buyers").over(cumulative_window).alias("cohort_size"),
        "revenue",
        F.sum("revenue").over(cumulative_window).alias("cumulative_revenue"),
    )
    value_per_customer = safe_divide("cumulative_revenue", "cohort_size")
    return cast_decimals_to_double(
        revenue_curve.withColumn("value_per_customer", value_per_customer)
    )


def cohort_revenue(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Report cumulative revenue per customer for each cohort."""
    mart = Mart.open(spark, data_dir, settings)
    return revenue_by_cohort(mart.sales, mart.snapshot)


def gap_percentiles(
    purchases: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute exact percentiles of the full days between a customer's consecutive purchase times.

    Returns one row per home state, plus an overall row with a null state. Percentiles are computed
    from a histogram of gap lengths, whose size is bounded by the date range.
    """
    histogram = (
        _compute_weighted_gaps(purchases, get_home_sort_column(purchases, settings))
        .groupBy(STATE, "days")
        .agg(F.sum("gaps").alias("gaps"), count_if("is_first").alias("buyers"))
    )
    percentiles = percentile("days", [0.5, 0.75, 0.9], col("gaps"))
    gaps_over_churn_window = sum_or_zero(
        when(is_churned(col("days"), settings), col("gaps"))
    )
    return histogram.rollup(STATE).agg(
        F.sum("gaps").alias("n_gaps"),
        F.sum("buyers").alias("n_customers"),
        percentiles[0].alias("p50_days"),
        percentiles[1].alias("p75_days"),
        percentiles[2].alias("p90_days"),
        safe_divide(gaps_over_churn_window, F.sum("gaps")).alias("share_over_window"),
    )


def _compute_weighted_gaps(purchases: DataFrame, home_sort_column: str) -> DataFrame:
    """Return gap lengths (``days``) and counts (``gaps``). ``is_first`` flags one row per customer."""
    customer_window = Window.partitionBy(CUSTOMER_UNIQUE_ID).orderBy("day")
    purchase_days = aggregate_purchase_days(
        purchases,
        count_distinct(PURCHASED_AT).alias("times"),
        earliest_sale(STATE, by=home_sort_column).alias("home"),
    ).withColumns(
        {
            STATE: F.min("home").over(Window.partitionBy(CUSTOMER_UNIQUE_ID))[STATE],
            "earlier_times": F.sum("times").over(customer_window) - col("times"),
        }
    )
    prior_purchase_count = col("earlier_times")
    interday_gap = struct(
        full_days_between("previous_at", "first_at").alias("days"),
        (prior_purchase_count > 0).cast("long").alias("gaps"),
        (prior_purchase_count == 1).alias("is_first"),
    )
    intraday_gaps = struct(
        lit(0).cast("long").alias("days"),
        (col("times") - 1).alias("gaps"),
        (prior_purchase_count == 0).alias("is_first"),
    )
    return purchase_days.select(
        STATE, inline(array(interday_gap, intraday_gaps))
    ).where("gaps > 0")


def purchase_gap_percentiles(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Report the time between purchases, for tuning the churn window to the purchase cycle."""
    return gap_percentiles(Mart.open(spark, data_dir, settings).purchases, settings)


def second_purchase_curve(purchases: DataFrame, snapshot: Column) -> DataFrame:
    """Compute the Kaplan-Meier survival curve for time to second purchase.

    Customers without a second purchase are right-censored at the snapshot, so that recent
    customers do not bias the repeat rate downward.
    """
    next_purchase_at = lead("first_at").over(
        Window.partitionBy(CUSTOMER_UNIQUE_ID).orderBy("day")
    )
    second_at = when(col("last_at") > col("first_at"), col("last_at")).otherwise(
        next_purchase_at
    )
    purchase_days = aggregate_purchase_days(purchases).withColumn(
        "second_at", second_at
    )
    first_purchase_days = purchase_days.where("previous_at IS NULL")
    duration = full_days_between("first_at", coalesce("second_at", snapshot))
    duration_counts = first_purchase_days.groupBy(duration.alias("duration_days")).agg(
        count("second_at").alias("n_repeated"),
        count_if(isnull("second_at")).alias("n_censored"),
    )
    n_exits = col("n_repeated") + col("n_censored")
    at_risk = F.sum(n_exits).over(Window.orderBy(desc("duration_days")))
    survival = product(1 - safe_divide("n_repeated", "at_risk")).over(
        Window.orderBy("duration_days")
    )
    event_table = duration_counts.select(
        "duration_days", at_risk.alias("at_risk"), "n_repeated", "n_censored"
    )
    return event_table.withColumn("survival", survival)


def repeat_purchase_survival(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Report how long customers take to make a second purchase."""
    mart = Mart.open(spark, data_dir, settings)
    return second_purchase_curve(mart.purchases, mart.snapshot)
