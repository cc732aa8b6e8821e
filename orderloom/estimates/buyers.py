"""Distinct buyer estimates from HyperLogLog sketches, which are mergeable unlike exact counts."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    count_distinct,
    date_from_unix_date,
    desc,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    lag,
    lit,
    row_number,
    when,
)

from orderloom.columns import MONTH, CUSTOMER_UNIQUE_ID, PURCHASED_AT, STATE
from orderloom.distributed.series import fill_gaps
from orderloom.functions.dates import day_number
from orderloom.plans.mart import Mart
from orderloom.settings import DEFAULT_SETTINGS, Settings
from orderloom.sources.sinks import publish_table

# 2**14 registers: at most 16 KB per sketch, with a standard error of 0.8%.
SKETCH_BITS = 14


def _buyer_sketch() -> Column:
    return hll_sketch_agg(CUSTOMER_UNIQUE_ID, SKETCH_BITS).alias("buyers")


def buyer_summaries(purchases: DataFrame) -> DataFrame:
    """Aggregate purchases into a sales count and a buyer sketch per state and month."""
    return purchases.groupBy(STATE, MONTH).agg(
        count("*").alias("n_sales"), _buyer_sketch()
    )


def combine_summaries(summaries: DataFrame) -> DataFrame:
    """Cube sales counts and buyer estimates by state and month. A null dimension marks a total."""
    return summaries.cube(STATE, MONTH).agg(
        F.sum("n_sales").alias("n_sales"),
        hll_sketch_estimate(hll_union_agg("buyers")).alias("approx_customers"),
    )


def approx_unique_customers(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Publish ``buyer_summaries`` and use it to estimate distinct buyers by state and month."""
    summaries = buyer_summaries(Mart.open(spark, data_dir, settings).purchases)
    return combine_summaries(publish_table(summaries, "buyer_summaries", output_dir))


def estimate_active_buyers(
    valid_orders: DataFrame,
    purchases: DataFrame,
    snapshot: Column,
    windows: Sequence[int],
) -> DataFrame:
    """Compute exact daily order counts and estimated buyers over each trailing window of days."""
    day = day_number(PURCHASED_AT).alias("day")
    # Aggregate separately: combined with a distinct count, Spark would build a sketch per order.
    order_counts = valid_orders.groupBy(day).agg(
        count_distinct("order_id").alias("n_orders")
    )
    daily_stats = order_counts.join(purchases.groupBy(day).agg(_buyer_sketch()), "day")
    last_day = day_number(snapshot)
    series = fill_gaps(
        daily_stats, [], "day", last=last_day, zero=["n_orders"], blank=["buyers"]
    )
    for n_days in windows:
        series = _with_trailing_buyers(series, n_days)
    return series.select(date_from_unix_date("day").alias("as_of_date"), "*").drop(
        "day", "buyers"
    )


def _with_trailing_buyers(series: DataFrame, n_days: int) -> DataFrame:
    """Add ``active_<n_days>d``, the estimated distinct buyers over the trailing ``n_days`` days.

    The series is split into blocks of ``n_days`` days, so each window is a suffix of one block plus
    a prefix of the next, both computed as cumulative unions. This takes three sketch merges per
    day, compared with ``n_days`` for a sliding frame.
    """
    block_window = Window.partitionBy("block")
    cumulative = (
        series.withColumn(
            "block", ceil(row_number().over(Window.orderBy("day")) / n_days)
        )
        .withColumn("head", _union_sketches_over(block_window.orderBy("day")))
        .withColumn("tail", _union_sketches_over(block_window.orderBy(desc("day"))))
    )
    prefix = col("head")
    suffix = lag("tail", n_days - 1).over(Window.orderBy("day"))
    n_buyers = hll_sketch_estimate(coalesce(hll_union(prefix, suffix), prefix, suffix))
    return cumulative.select(
        *series.columns, coalesce(n_buyers, lit(0)).alias(f"active_{n_days}d")
    )


def _union_sketches_over(window: WindowSpec) -> Column:
    """Union the buyer sketches over ``window``, returning null if there are none.

    Spark would otherwise return an empty sketch with a different precision.
    """
    return when(count("buyers").over(window) > 0, hll_union_agg("buyers").over(window))


def approx_active_customers(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    windows: Sequence[int] = (30, 180),
) -> DataFrame:
    """Estimate active buyers over trailing windows for each day."""
    mart = Mart.open(spark, data_dir, settings)
    return estimate_active_buyers(
        mart.valid_orders, mart.purchases, mart.snapshot, windows
    )
