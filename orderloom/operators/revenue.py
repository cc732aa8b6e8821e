"""Per-order revenue, reconciled from items and payments."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, when

from orderloom.functions.numbers import sum_or_zero
from orderloom.functions.parsing import parse_amount_or_zero

REVENUE_COLUMNS = (
    "order_id",
    "items_total",
    "freight_total",
    "n_items",
    "payment_revenue",
    "order_revenue",
)


def aggregate_items(items: DataFrame) -> DataFrame:
    """Compute ``items_total``, ``freight_total`` and ``n_items`` for each order with items."""
    return _select_item_amounts(items).groupBy("order_id").agg(*_item_sums())


def aggregate_payments(payments: DataFrame) -> DataFrame:
    """Compute ``payment_revenue``, net of refunds, for each order with payments."""
    return _select_payment_amounts(payments).groupBy("order_id").agg(_payment_sum())


def reconcile_revenue(items: DataFrame, payments: DataFrame) -> DataFrame:
    """Compute revenue per order in either input: net payments if positive, else price plus freight.

    The inputs are unioned and aggregated once, which avoids a join and any row fan-out, and also
    works on streams. The result has ``REVENUE_COLUMNS`` plus ``n_item_rows`` and
    ``n_payment_rows``.
    """
    amounts = _select_item_amounts(items).unionByName(
        _select_payment_amounts(payments), allowMissingColumns=True
    )
    totals = amounts.groupBy("order_id").agg(
        *_item_sums(),
        _payment_sum(),
        count("price").alias("n_item_rows"),
        count("paid").alias("n_payment_rows"),
    )
    return with_order_revenue(totals)


def with_order_revenue(totals: DataFrame) -> DataFrame:
    """Add ``order_revenue``, derived from each order's item, freight and payment totals."""
    paid = col("payment_revenue")
    billed = col("items_total") + col("freight_total")
    return totals.withColumn("order_revenue", when(paid > 0, paid).otherwise(billed))


def _select_item_amounts(items: DataFrame) -> DataFrame:
    price = parse_amount_or_zero("price")
    freight = parse_amount_or_zero("freight_value")
    return items.select(
        "order_id", "order_item_id", price.alias("price"), freight.alias("freight")
    )


def _select_payment_amounts(payments: DataFrame) -> DataFrame:
    return payments.select(
        "order_id", parse_amount_or_zero("payment_value").alias("paid")
    )


def _item_sums() -> list[Column]:
    return [
        sum_or_zero("price").alias("items_total"),
        sum_or_zero("freight").alias("freight_total"),
        count("order_item_id").alias("n_items"),
    ]


def _payment_sum() -> Column:
    return sum_or_zero("paid").alias("payment_revenue")
