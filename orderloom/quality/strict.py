"""Strict order validation for consumers, such as finance, that cannot tolerate duplicate rows."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, struct, when

from orderloom.columns import CUSTOMER_UNIQUE_ID, PURCHASED_AT
from orderloom.distributed.joins import NO_HOT_KEYS, find_hot_keys, salted_join
from orderloom.functions.numbers import cast_decimals_to_double
from orderloom.functions.parsing import parse_time
from orderloom.operators.fact import with_revenue
from orderloom.operators.orders import deduplicate_orders, parse_orders
from orderloom.operators.revenue import reconcile_revenue
from orderloom.plans.mart import Mart
from orderloom.settings import DEFAULT_SETTINGS, Settings
from orderloom.sources.sinks import publish_table
from orderloom.sources.staging import stage

ACCEPTED = "accepted"


def validate_orders(
    exports: Mapping[str, DataFrame], settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return one row per order with its raw values, validation ``verdict`` and revenue.

    The unique customer ID is set only for accepted orders. Exact duplicate rows count once in
    every export.
    """
    raw_orders = exports["shop_orders"]
    customers = exports["shop_customers"]
    record = struct(*customers.columns)
    customer_lookup = customers.groupBy("customer_id").agg(
        (F.min(record) != F.max(record)).alias("is_conflicting"),
        F.min(record)[CUSTOMER_UNIQUE_ID].alias(CUSTOMER_UNIQUE_ID),
    )
    value_columns = [name for name in raw_orders.columns if name != "order_id"]
    items = exports["order_items"].distinct()
    payments = exports["order_payments"].distinct()
    orders = deduplicate_orders(raw_orders, *value_columns)
    joined = salted_join(
        with_revenue(
            orders, reconcile_revenue(items, payments), repeated_orders=NO_HOT_KEYS
        ),
        customer_lookup,
        "customer_id",
        "left",
        hot_left=find_hot_keys(raw_orders, "customer_id"),
        scatter_by="order_id",
    )
    verdict = (
        when(parse_time(PURCHASED_AT, settings.time_formats).isNull(), "bad_time")
        .when(isnull("is_conflicting"), "no_customer")
        .when(col("is_conflicting"), "conflicting_customer")
        .when(isnull(CUSTOMER_UNIQUE_ID), "no_person")
        .otherwise(ACCEPTED)
    )
    unique_id = when(verdict == ACCEPTED, col(CUSTOMER_UNIQUE_ID)).alias(
        CUSTOMER_UNIQUE_ID
    )
    metric_columns = ("order_revenue", "n_items")
    return joined.select(
        *raw_orders.columns, verdict.alias("verdict"), unique_id, *metric_columns
    )


def validated_orders(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Write valid orders to ``accepted_orders`` and the rest, unparsed, to ``quarantined_orders``."""
    validated = stage(
        validate_orders(Mart.open(spark, data_dir, settings).exports, settings)
    )
    is_accepted = col("verdict") == ACCEPTED
    parsed_orders = parse_orders(validated.where(is_accepted), settings)
    accepted = publish_table(parsed_orders, "accepted_orders", output_dir)
    quarantined = publish_table(
        validated.where(~is_accepted), "quarantined_orders", output_dir
    )
    columns = ("order_id", "verdict", CUSTOMER_UNIQUE_ID, "order_revenue", "n_items")
    return cast_decimals_to_double(
        accepted.select(*columns).unionByName(quarantined.select(*columns))
    )
