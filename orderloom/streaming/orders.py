"""Streaming jobs that maintain order-level tables."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from orderloom.columns import PURCHASED_AT
from orderloom.functions.numbers import TOTAL_TYPE, cast_decimals_to_double
from orderloom.incremental.updates import (
    VERSION_COLUMNS,
    get_latest_versions,
    select_sale_fields,
)
from orderloom.operators.fact import FACT_COLUMNS
from orderloom.operators.orders import is_valid_sale
from orderloom.operators.revenue import reconcile_revenue
from orderloom.settings import DEFAULT_SETTINGS, Settings
from orderloom.sources.keyed_table import KeyedTable
from orderloom.sources.schemas import SALE_FIELDS, to_ddl
from orderloom.sources.versions import AppendOnlyTable
from orderloom.streaming.job import SALE_LOOKUPS, StreamJob, deduplicate_stream


class FactStream(StreamJob):
    """Appends incoming orders to the order fact table."""

    name = "live_fact_orders"
    lookups = (*SALE_LOOKUPS, "geolocation")

    @cached_property
    def fact(self) -> AppendOnlyTable:
        """The order fact table, containing all committed batches."""
        return AppendOnlyTable(self.spark, f"{self.folder}/fact", to_ddl(FACT_COLUMNS))

    def source(self) -> DataFrame:
        return self.follow("shop_orders")

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.fact.append(self.mart.for_orders(batch_df).fact, batch_id)

    def result(self) -> DataFrame:
        return cast_decimals_to_double(self.fact.read())


def stream_fact_orders(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Build the order fact table from a stream of orders."""
    return FactStream(spark, data_dir, settings, output_dir).catch_up()


class RevenueStream(StreamJob):
    """Maintains running totals per order, tolerating out-of-order or missing items and payments."""

    name = "live_order_revenue"

    @cached_property
    def orders(self) -> KeyedTable:
        """The reconciled revenue per order."""
        schema = f"""order_id string, items_total {TOTAL_TYPE}, freight_total {TOTAL_TYPE}, n_items bigint,
            payment_revenue {TOTAL_TYPE}, order_revenue {TOTAL_TYPE}"""
        return self.table("orders", schema, ["order_id"])

    def source(self) -> DataFrame:
        return reconcile_revenue(
            self.follow("order_items"), self.follow("order_payments")
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.orders.merge(batch_df, batch_id)

    def result(self) -> DataFrame:
        return cast_decimals_to_double(self.orders.read())


def stream_order_revenue(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Compute each order's reconciled revenue from the item and payment streams."""
    return RevenueStream(spark, data_dir, settings, output_dir).catch_up()


class StatusStream(StreamJob):
    """Maintains each order's latest update. Stale updates only increment ``n_updates``."""

    name = "live_order_status"

    @cached_property
    def orders(self) -> KeyedTable:
        """The latest state per order."""
        schema = f"""order_id string, update_id bigint, changed_at timestamp_ntz,
            customer_id string, order_status string, {PURCHASED_AT} timestamp_ntz,
            is_valid_sale boolean, n_updates bigint"""
        return self.table("orders", schema, ["order_id"])

    def source(self) -> DataFrame:
        updates = select_sale_fields(
            self.follow("order_updates"), self.settings, *VERSION_COLUMNS
        )
        return deduplicate_stream(
            updates.select("order_id", *VERSION_COLUMNS, *SALE_FIELDS[1:])
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        updates = batch_df.withColumns(
            {"is_valid_sale": is_valid_sale(self.settings), "n_updates": lit(1)}
        )
        candidates = self.orders.lookup(updates, before=batch_id).unionByName(updates)
        latest = get_latest_versions(candidates, F.sum("n_updates").alias("n_in_all"))
        self.orders.merge(latest.withColumn("n_updates", col("n_in_all")), batch_id)

    def result(self) -> DataFrame:
        return self.orders.read()


def stream_order_status(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Compute the latest state of each updated order by streaming the change feed."""
    return StatusStream(spark, data_dir, settings, output_dir).catch_up()
