"""Order change feed (CDC) helpers. Rows are full after-images and may be duplicated or late."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, struct

from orderloom.columns import PURCHASED_AT
from orderloom.distributed.joins import HotKeys, salted_join
from orderloom.functions.parsing import parse_time
from orderloom.settings import Settings
from orderloom.sources.schemas import SALE_FIELDS

# Versions are ordered by change timestamp; update_id only breaks ties.
VERSION_COLUMNS = ("changed_at", "update_id")
# Schema of the update rows returned by :func:`select_sale_fields`.
VERSIONED_ORDER_SCHEMA = f"""order_id string, customer_id string, order_status string,
    {PURCHASED_AT} timestamp_ntz, changed_at timestamp_ntz, update_id bigint"""


def get_latest_versions(updates: DataFrame, *aggregates: Column) -> DataFrame:
    """Return the latest update per order, plus any extra ``aggregates``. Supports streaming input."""
    value_columns = [
        name for name in updates.columns if name not in ("order_id", *VERSION_COLUMNS)
    ]
    latest_version = F.max(struct(*VERSION_COLUMNS, *value_columns)).alias("newest")
    orders = updates.groupBy("order_id").agg(latest_version, *aggregates)
    return orders.select("*", "newest.*").drop("newest")


def apply_order_updates(
    raw_orders: DataFrame, latest_updates: DataFrame, hot_keys: HotKeys | None = None
) -> DataFrame:
    """Replace all rows of each changed order with its latest version.

    Args:
        hot_keys: Heavily skewed order IDs, if already known.
    """
    changed_ids = latest_updates.select("order_id", lit(True).alias("is_changed"))
    flagged_orders = salted_join(
        raw_orders, changed_ids, "order_id", "left", hot_left=hot_keys
    )
    unchanged_orders = flagged_orders.where("is_changed IS NULL")
    return unchanged_orders.select(raw_orders.columns).unionByName(
        latest_updates.select(raw_orders.columns)
    )


def select_sale_fields(
    orders: DataFrame, settings: Settings, *extra_columns: str
) -> DataFrame:
    """Select ``SALE_FIELDS`` and ``extra_columns``, parsing the string or typed purchase time."""
    purchased_at = parse_time(PURCHASED_AT, settings.time_formats)
    return orders.select(*SALE_FIELDS, *extra_columns).withColumn(
        PURCHASED_AT, purchased_at
    )
