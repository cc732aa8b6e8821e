"""Per-buyer aggregations: totals, recency, churn and lifetime value.

Partial aggregation before the shuffle limits skew: even a buyer with a third of all orders
reaches the final task as one row per input partition.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, count_if, lag, struct, when

from orderloom.columns import (
    CITY,
    CUSTOMER_UNIQUE_ID,
    PURCHASED_AT,
    SEGMENT,
    SOURCE_POSITION,
    STATE,
)
from orderloom.functions.dates import day_number, full_days_between
from orderloom.functions.numbers import (
    TOTAL_TYPE,
    safe_divide,
    round_half_even,
    sum_or_zero,
)
from orderloom.functions.rfm import is_churned, lifetime_value_if_active
from orderloom.settings import DEFAULT_SETTINGS, SOURCE_ORDER, Settings

# Customer table schema, grouped by the step that adds each column.
TOTAL_COLUMNS = {
    CUSTOMER_UNIQUE_ID: "string",
    "first_purchase_date": "timestamp_ntz",
    "last_purchase_date": "timestamp_ntz",
    "frequency": "bigint",
    "monetary": TOTAL_TYPE,
    STATE: "string",
    CITY: "string",
}
METRIC_COLUMNS = {
    **TOTAL_COLUMNS,
    "recency_days": "bigint",
    "tenure_days": "bigint",
    "avg_order_value": "double",
}
SCORE_COLUMNS = {
    "R_score": "int",
    "F_score": "int",
    "M_score": "int",
    "RFM_score": "string",
}
VALUE_COLUMNS = {
    "is_churned": "boolean",
    "CLV_historical": "double",
    "CLV_projected": "double",
}
CUSTOMER_COLUMNS = {
    **METRIC_COLUMNS,
    **SCORE_COLUMNS,
    SEGMENT: "string",
    **VALUE_COLUMNS,
}


def filter_identified_sales(sales: DataFrame) -> DataFrame:
    """Keep sales with a non-null buyer ID. Unidentified sales count only toward overall totals."""
    return sales.where(col(CUSTOMER_UNIQUE_ID).isNotNull())


def earliest_sale(*columns: Column | str, by: str = PURCHASED_AT) -> Column:
    """Aggregate to a struct of ``by``, the order ID and ``columns`` from the earliest sale.

    Spark does not guarantee row order, so ties go to the lowest order ID, then the lowest values.
    """
    return F.min(struct(by, "order_id", *columns))


def get_home_sort_column(sales: DataFrame, settings: Settings) -> str:
    """Return the column whose minimum sets a buyer's home location under ``settings.home_rule``."""
    if settings.home_rule != SOURCE_ORDER:
        return PURCHASED_AT
    if SOURCE_POSITION not in sales.columns:
        raise ValueError(
            "Only export files have a source order; updates and streams do not"
        )
    return SOURCE_POSITION


def customer_totals(
    sales: DataFrame, home: Sequence[str] = (STATE, CITY), home_by: str = PURCHASED_AT
) -> DataFrame:
    """Aggregate first and last purchase, distinct order count, spend and home location per buyer.

    Sales with a null buyer ID are grouped into one row, so the totals reconcile with overall sales.

    Args:
        home: Columns to take from the first sale. String columns force a sort aggregate instead of
            a hash aggregate, so leave this empty if they are not needed.
        home_by: Sort column that determines the first sale, such as a source sequence number.
    """
    return sales.groupBy(CUSTOMER_UNIQUE_ID).agg(
        F.min(PURCHASED_AT).alias("first_purchase_date"),
        F.max(PURCHASED_AT).alias("last_purchase_date"),
        count_distinct("order_id").alias("frequency"),
        F.sum("order_revenue").alias("monetary"),
        *(earliest_sale(*home, by=home_by)[name].alias(name) for name in home),
    )


def split_totals_at_cutoff(sales: DataFrame, cutoff: Column) -> DataFrame:
    """Aggregate each buyer's totals as of ``cutoff``, along with their activity after it.

    Later activity is in ``later_orders``, ``later_revenue`` and the overall ``latest_purchase``.
    Buyers acquired after the cutoff have a ``frequency`` of 0. One aggregation covers both
    periods, so a backtest needs no join.
    """
    orders = (
        filter_identified_sales(sales)
        .groupBy(CUSTOMER_UNIQUE_ID, "order_id", PURCHASED_AT)
        .agg(F.sum("order_revenue").alias("order_revenue"))
    )
    purchased_at = col(PURCHASED_AT)
    revenue = col("order_revenue")
    is_historical = purchased_at <= cutoff
    return orders.groupBy(CUSTOMER_UNIQUE_ID).agg(
        F.min(when(is_historical, purchased_at)).alias("first_purchase_date"),
        F.max(when(is_historical, purchased_at)).alias("last_purchase_date"),
        count_if(is_historical).alias("frequency"),
        sum_or_zero(when(is_historical, revenue)).alias("monetary"),
        count_if(~is_historical).alias("later_orders"),
        sum_or_zero(when(~is_historical, revenue)).alias("later_revenue"),
        F.max(purchased_at).alias("latest_purchase"),
    )


def with_recency(
    buyers: DataFrame, snapshot: Column, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Add ``recency_days`` and ``is_churned``, derived from ``last_purchase_date``."""
    recency = full_days_between("last_purchase_date", snapshot)
    return buyers.withColumns(
        {"recency_days": recency, "is_churned": is_churned(recency, settings)}
    )


def with_customer_metrics(
    totals: DataFrame, snapshot: Column, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Add recency, churn, tenure, average order value, and historical and projected CLV."""
    projected_clv = when(col("is_churned"), 0.0).otherwise(
        lifetime_value_if_active(settings)
    )
    return (
        with_recency(totals, snapshot, settings)
        .withColumn(
            "tenure_days",
            full_days_between("first_purchase_date", "last_purchase_date"),
        )
        .withColumns(
            {
                "avg_order_value": round_half_even(
                    safe_divide("monetary", "frequency"), 2
                ),
                "CLV_historical": round_half_even("monetary", 2),
                "CLV_projected": round_half_even(projected_clv, 2),
            }
        )
    )


def compute_churn_status(
    purchases: DataFrame, snapshot: Column, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute each buyer's recency and churn flag. No revenue column is required."""
    by_buyer = filter_identified_sales(purchases).groupBy(CUSTOMER_UNIQUE_ID)
    last_purchases = by_buyer.agg(F.max(PURCHASED_AT).alias("last_purchase_date"))
    return with_recency(last_purchases, snapshot, settings)


def aggregate_purchase_days(purchases: DataFrame, *agg_exprs: Column) -> DataFrame:
    """Aggregate purchases by buyer and ``day`` number, for analyzing intervals between purchases.

    ``first_at`` and ``last_at`` are the day's first and last sale times, and ``previous_at`` is
    the buyer's last sale before that day. Same-day sales are 0 whole days apart, so no interval is
    lost, and each window partition has at most one row per calendar day regardless of order volume.
    """
    purchase_days = (
        filter_identified_sales(purchases)
        .groupBy(CUSTOMER_UNIQUE_ID, day_number(PURCHASED_AT).alias("day"))
        .agg(
            F.min(PURCHASED_AT).alias("first_at"),
            F.max(PURCHASED_AT).alias("last_at"),
            *agg_exprs,
        )
    )
    buyer_window = Window.partitionBy(CUSTOMER_UNIQUE_ID).orderBy("day")
    return purchase_days.withColumn("previous_at", lag("last_at").over(buyer_window))
