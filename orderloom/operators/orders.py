"""Cleaning and profiling of the order export."""

import logging
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    isnull,
    lit,
    month,
    when,
    year,
)

from orderloom.columns import MONTH, PURCHASED_AT
from orderloom.functions.dates import timestamp_ntz_literal, year_month
from orderloom.functions.parsing import parse_time
from orderloom.settings import DEFAULT_SETTINGS, Settings
from orderloom.sources.schemas import ORDER_TIME_COLUMNS

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class OrderProfile:
    """Statistics from one scan of the order export. Timestamps are ``None`` if it has no sales."""

    n_rows: int
    n_undated: int
    earliest_sale: datetime | None
    latest_sale: datetime | None

    def report_dropped(self) -> None:
        """Log the number of rows dropped for a missing or unparseable purchase timestamp."""
        log.info("Dropped %d of %d order rows as undated", self.n_undated, self.n_rows)


def is_valid_sale(settings: Settings) -> Column:
    """Return whether ``order_status`` counts as a sale, or false if the status is null."""
    return coalesce(col("order_status").isin(*settings.valid_statuses), lit(False))


def parse_orders(
    raw_orders: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Parse order timestamps and drop rows with a missing or unparseable purchase timestamp."""
    timestamp_columns = [
        name for name in ORDER_TIME_COLUMNS if name in raw_orders.columns
    ]
    parsed = {
        name: parse_time(name, settings.time_formats) for name in timestamp_columns
    }
    return raw_orders.withColumns(parsed).where(col(PURCHASED_AT).isNotNull())


def with_order_attributes(
    orders: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Add the valid-sale flag and date parts to parsed orders, dropping any after the snapshot."""
    if settings.snapshot:
        orders = orders.where(
            col(PURCHASED_AT) <= timestamp_ntz_literal(settings.snapshot)
        )
    return orders.withColumns(
        {
            "is_valid_sale": is_valid_sale(settings),
            MONTH: year_month(PURCHASED_AT),
            "order_year": year(PURCHASED_AT),
            "order_month": month(PURCHASED_AT),
        }
    )


def deduplicate_orders(orders: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate orders with map-side aggregation, keeping the maximum of each of ``columns``.

    Unlike ``distinct``, this leaves the rows partitioned for a join on ``order_id``.
    """
    return orders.groupBy("order_id").agg(
        *(F.max(name).alias(name) for name in columns)
    )


def profile_orders(
    raw_orders: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> OrderProfile:
    """Count total and undated rows, and find the time range of valid sales."""
    purchased_at = parse_time(PURCHASED_AT, settings.time_formats).alias(PURCHASED_AT)
    parsed_orders = raw_orders.select("order_status", purchased_at)
    sold_at = when(is_valid_sale(settings), col(PURCHASED_AT))
    (row,) = parsed_orders.agg(
        count("*"), count_if(isnull(PURCHASED_AT)), F.min(sold_at), F.max(sold_at)
    ).collect()
    return OrderProfile(*row)
