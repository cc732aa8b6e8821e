"""Streaming sales aggregation by day and state."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import date_from_unix_date

from orderloom.columns import STATE
from orderloom.functions.numbers import TOTAL_TYPE, cast_decimals_to_double
from orderloom.reports.sales import daily_totals
from orderloom.settings import DEFAULT_SETTINGS, Settings
from orderloom.sources.keyed_table import KeyedTable
from orderloom.streaming.job import SALE_LOOKUPS, StreamJob, deduplicate_stream


class DailySalesStream(StreamJob):
    """Deduplicates orders so that each micro-batch's totals can be added to the stored totals."""

    name = "live_daily_sales"
    lookups = SALE_LOOKUPS

    @cached_property
    def days(self) -> KeyedTable:
        """Sales totals keyed by purchase date and state."""
        schema = f"sale_date date, {STATE} string, total_sales {TOTAL_TYPE}, total_orders bigint"
        return self.table("days", schema, ["sale_date", STATE])

    def source(self) -> DataFrame:
        return deduplicate_stream(self.follow_valid_orders())

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        sales = self.mart.for_orders(batch).sales
        batch_totals = daily_totals(sales).withColumn(
            "sale_date", date_from_unix_date("day")
        )
        totals = (
            self.days.read(before=batch_id)
            .unionByName(batch_totals.drop("day"))
            .groupBy("sale_date", STATE)
            .agg(*(F.sum(name).alias(name) for name in ("total_sales", "total_orders")))
        )
        self.days.replace(totals, batch_id)

    def result(self) -> DataFrame:
        return cast_decimals_to_double(self.days.read())


def stream_daily_sales(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Compute daily sales per state from a deduplicated stream of orders."""
    return DailySalesStream(spark, data_dir, settings, output_dir).catch_up()
