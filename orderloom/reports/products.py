"""Product and seller reports. Orders are deduplicated, but duplicate item rows are counted."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_distinct, count_if, desc

from orderloom.columns import MONTH, CUSTOMER_UNIQUE_ID, PURCHASED_AT, SEGMENT
from orderloom.distributed.joins import NO_HOT_KEYS, HotKeys, find_hot_keys, salted_join
from orderloom.distributed.ranking import select_top_k
from orderloom.functions.dates import year_month
from orderloom.functions.numbers import cast_decimals_to_double, safe_divide, share
from orderloom.functions.parsing import parse_amount_or_zero, parse_time
from orderloom.operators.customers import compute_churn_status, filter_identified_sales
from orderloom.operators.orders import deduplicate_orders
from orderloom.plans.mart import Mart
from orderloom.settings import DEFAULT_SETTINGS, Settings
from orderloom.sources.staging import stage

LOCAL_CATEGORY_NAME = "product_category_name"
HANDED_OVER_AT = "order_delivered_carrier_date"


def categorize_order_items(
    mart: Mart, orders: DataFrame, hot_order_ids: HotKeys = NO_HOT_KEYS
) -> DataFrame:
    """Return the line items of ``orders`` with parsed amounts and a ``category``.

    The category is the English name, falling back to the local name and then the unknown label.
    ``hot_order_ids`` are the skewed join keys in ``orders``.
    """
    items = mart.exports["order_items"]
    products = salted_join(
        mart.exports["products"],
        mart.exports["category_translation"],
        LOCAL_CATEGORY_NAME,
        "left",
        scatter_by="product_id",
    ).select(
        "product_id",
        coalesce(f"{LOCAL_CATEGORY_NAME}_english", LOCAL_CATEGORY_NAME).alias(
            "category"
        ),
    )
    parsed_items = items.withColumns(
        {name: parse_amount_or_zero(name) for name in ("price", "freight_value")}
    )
    line_items = salted_join(
        parsed_items, products, "product_id", "left", scatter_by="order_id"
    )
    return salted_join(
        line_items.fillna(mart.settings.unknown_label, ["category"]),
        orders,
        "order_id",
        hot_left=find_hot_keys(items, "order_id"),
        hot_right=hot_order_ids,
        scatter_by="price",
    )


def sales_by_category(mart: Mart) -> DataFrame:
    """Aggregate line items, orders, item sales and freight by category and month.

    Each row includes the category's share of that month's item sales.
    """
    category_totals = (
        categorize_order_items(
            mart, deduplicate_orders(mart.valid_orders, PURCHASED_AT)
        )
        .groupBy("category", year_month(PURCHASED_AT).alias(MONTH))
        .agg(
            count("*").alias("n_lines"),
            count_distinct("order_id").alias("n_orders"),
            F.sum("price").alias("item_sales"),
            F.sum("freight_value").alias("freight"),
        )
    )
    month_total = F.sum("item_sales").over(Window.partitionBy(MONTH))
    return cast_decimals_to_double(
        category_totals.withColumn(
            "month_share", safe_divide("item_sales", month_total)
        )
    )


def category_sales(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Report monthly sales by product category."""
    return sales_by_category(Mart.open(spark, data_dir, settings))


def top_categories_by_segment(mart: Mart, k: int) -> DataFrame:
    """Return the top ``k`` categories by item sales for each segment.

    A line item counts once for each customer linked to its order.
    """
    order_customers = salted_join(
        filter_identified_sales(mart.stage_sales().sales).select(
            "order_id", CUSTOMER_UNIQUE_ID
        ),
        mart.segments.select(CUSTOMER_UNIQUE_ID, SEGMENT),
        CUSTOMER_UNIQUE_ID,
        scatter_by="order_id",
    )
    category_totals = (
        categorize_order_items(
            mart, order_customers.distinct(), find_hot_keys(mart.sales, "order_id")
        )
        .groupBy(SEGMENT, "category")
        .agg(
            F.sum("price").alias("item_sales"),
            count_distinct(CUSTOMER_UNIQUE_ID).alias("n_customers"),
        )
    )
    top_k = select_top_k(category_totals, k, [desc("item_sales"), "category"], SEGMENT)
    columns = (SEGMENT, "position", "category", "item_sales", "n_customers")
    return cast_decimals_to_double(top_k.select(*columns))


def segment_top_categories(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    k: int = 5,
) -> DataFrame:
    """List the top product categories by spend for each segment."""
    return top_categories_by_segment(Mart.open(spark, data_dir, settings), k)


def seller_scorecard(mart: Mart) -> DataFrame:
    """Compute sales, late handover rate, customer count and customer churn rate per seller."""
    shipments = stage(_aggregate_shipments(mart))
    seller_metrics = shipments.groupBy("seller_id").agg(
        F.sum("n_lines").alias("n_lines"),
        count("*").alias("n_orders"),
        F.sum("item_sales").cast("double").alias("item_sales"),
        safe_divide(F.sum("n_late"), F.sum("n_timed")).alias("late_handover_rate"),
    )
    return (
        seller_metrics.join(
            _aggregate_seller_buyers(mart, shipments), "seller_id", "left"
        )
        .join(mart.exports["sellers"], "seller_id", "left")
        .fillna({"seller_state": mart.settings.unknown_label, "n_customers": 0})
        .select(
            "seller_id",
            "seller_state",
            *seller_metrics.columns[1:],
            "n_customers",
            "churn_rate",
        )
    )


def _aggregate_shipments(mart: Mart) -> DataFrame:
    """Aggregate line items to one row per seller and valid order."""
    shipping_deadline = parse_time("shipping_limit_date", mart.settings.time_formats)
    line_items = (
        mart.exports["order_items"]
        .where(col("seller_id").isNotNull())
        .withColumns({"price": parse_amount_or_zero("price"), "due": shipping_deadline})
    )
    unique_orders = deduplicate_orders(mart.valid_orders, HANDED_OVER_AT)
    is_late = col(HANDED_OVER_AT) > col("due")
    return (
        salted_join(line_items, unique_orders, "order_id", scatter_by="price")
        .groupBy("order_id", "seller_id")
        .agg(
            count("*").alias("n_lines"),
            F.sum("price").alias("item_sales"),
            count(is_late).alias("n_timed"),
            count_if(is_late).alias("n_late"),
        )
    )


def _aggregate_seller_buyers(mart: Mart, shipments: DataFrame) -> DataFrame:
    """Compute the distinct customer count and customer churn rate per seller."""
    identified = filter_identified_sales(mart.purchases).select(
        "order_id", CUSTOMER_UNIQUE_ID, PURCHASED_AT
    )
    purchases = stage(identified.distinct())
    status = compute_churn_status(purchases, mart.snapshot, mart.settings).select(
        CUSTOMER_UNIQUE_ID, "is_churned"
    )
    order_customers = salted_join(
        purchases, status, CUSTOMER_UNIQUE_ID, scatter_by="order_id"
    )
    seller_customers = salted_join(
        shipments,
        order_customers,
        "order_id",
        hot_right=find_hot_keys(purchases, "order_id"),
        scatter_by="seller_id",
    )
    return (
        seller_customers.select("seller_id", CUSTOMER_UNIQUE_ID, "is_churned")
        .distinct()
        .groupBy("seller_id")
        .agg(count("*").alias("n_customers"), share("is_churned").alias("churn_rate"))
    )


def seller_performance(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return a scorecard for every seller with at least one sale."""
    return seller_scorecard(Mart.open(spark, data_dir, settings))
