"""Joins that build the order fact table.

The joins preserve every order and do not deduplicate: an order that was exported twice, or whose
customer record exists twice, has two rows. The ``quality`` package measures that effect.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit, struct

from orderloom.columns import CITY, PURCHASED_AT, SOURCE_POSITION, STATE
from orderloom.distributed.joins import NO_HOT_KEYS, HotKeys, salted_join
from orderloom.functions.numbers import TOTAL_TYPE
from orderloom.settings import DEFAULT_SETTINGS, Settings

# Order fact table schema, in published column order.
FACT_COLUMNS = {
    "order_id": "string",
    "customer_id": "string",
    "customer_unique_id": "string",
    "order_status": "string",
    "is_valid_sale": "boolean",
    "order_purchase_timestamp": "timestamp_ntz",
    "order_year_month": "string",
    "order_year": "int",
    "order_month": "int",
    "order_revenue": TOTAL_TYPE,
    "n_items": "bigint",
    "customer_city": "string",
    "customer_state": "string",
    "lat": "double",
    "lng": "double",
}


def with_customers(
    orders: DataFrame,
    customers: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
    *,
    busy_customers: HotKeys | None = None,
    repeated_customers: HotKeys = NO_HOT_KEYS,
) -> DataFrame:
    """Left join the buyer ID and location onto each order. Unmatched orders get a null buyer ID.

    If both sides have a ``SOURCE_POSITION``, it becomes a struct of (order, customer) positions.

    Args:
        busy_customers: Hot ``customer_id`` keys in ``orders``, if already known.
        repeated_customers: Hot ``customer_id`` keys in ``customers``.
    """
    joined = salted_join(
        orders,
        customers.withColumnRenamed(SOURCE_POSITION, "_record_position"),
        "customer_id",
        "left",
        hot_left=busy_customers,
        hot_right=repeated_customers,
        scatter_by=PURCHASED_AT,
    )
    if SOURCE_POSITION in orders.columns:
        joined = joined.withColumn(
            SOURCE_POSITION, struct(SOURCE_POSITION, "_record_position")
        )
    return joined.drop("_record_position").fillna(settings.unknown_label, [CITY, STATE])


def with_revenue(
    orders: DataFrame, revenue: DataFrame, *, repeated_orders: HotKeys | None = None
) -> DataFrame:
    """Add ``order_revenue`` and ``n_items``, defaulting to 0 for orders with no items or payments.

    Args:
        repeated_orders: Hot ``order_id`` keys in ``orders``, if already known.
    """
    metric_columns = ("order_revenue", "n_items")
    lookup = revenue.select("order_id", *metric_columns)
    joined = salted_join(orders, lookup, "order_id", "left", hot_left=repeated_orders)
    return joined.withColumns({name: coalesce(name, lit(0)) for name in metric_columns})
