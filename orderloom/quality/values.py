"""Data quality checks that list unparseable or inconsistent values to fix at the source."""

from collections.abc import Callable, Mapping
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from orderloom.columns import PURCHASED_AT, ZIP_PREFIX
from orderloom.distributed.joins import salted_join
from orderloom.distributed.medians import group_medians
from orderloom.functions.geo import great_circle_km
from orderloom.functions.numbers import cast_decimals_to_double
from orderloom.functions.parsing import parse_amount, parse_time
from orderloom.operators.locations import address_points
from orderloom.plans.mart import Mart
from orderloom.settings import DEFAULT_SETTINGS, Settings
from orderloom.sources.schemas import ORDER_TIME_COLUMNS
from orderloom.sources.staging import stage


class _ParseCheck(NamedTuple):
    parse: Callable[[str], Column]
    effect: str
    may_be_null: bool = False


def find_unparseable_values(
    exports: Mapping[str, DataFrame], settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return unparseable timestamps and amounts per order, with the cleaning action for each."""
    time_parser = partial(parse_time, formats=settings.time_formats)
    amount_check = _ParseCheck(parse_amount, "set_zero")
    table_checks = {
        "shop_orders": {
            **dict.fromkeys(
                ORDER_TIME_COLUMNS,
                _ParseCheck(time_parser, "set_null", may_be_null=True),
            ),
            PURCHASED_AT: _ParseCheck(time_parser, "row_dropped"),
        },
        "order_items": {"price": amount_check, "freight_value": amount_check},
        "order_payments": {"payment_value": amount_check},
    }
    failure_dfs = (
        _find_parse_failures(name, exports[name], checks)
        for name, checks in table_checks.items()
    )
    failures = reduce(DataFrame.unionByName, failure_dfs)
    return failures.groupBy(failures.columns).agg(count("*").alias("n_rows"))


def _find_parse_failures(
    table_name: str, df: DataFrame, checks: Mapping[str, _ParseCheck]
) -> DataFrame:
    failure_exprs = [
        when(
            (isnotnull(name) | lit(not check.may_be_null)) & check.parse(name).isNull(),
            struct(
                lit(name).alias("column_name"),
                "order_id",
                col(name).cast("string").alias("raw_value"),
                lit(check.effect).alias("effect"),
            ),
        )
        for name, check in checks.items()
    ]
    exploded = df.select(
        lit(table_name).alias("table_name"), inline(array(*failure_exprs))
    )
    return exploded.where(col("column_name").isNotNull())


def rejected_values(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """List every timestamp and amount that cleaning replaces with null or zero."""
    return find_unparseable_values(
        Mart.open(spark, data_dir, settings).exports, settings
    )


def find_payment_mismatches(raw_orders: DataFrame, revenue: DataFrame) -> DataFrame:
    """Return orders whose payments do not reconcile with items plus freight, and the first issue found."""
    order_ids = (
        raw_orders.select("order_id").distinct().withColumn("is_listed", lit(True))
    )
    paid = coalesce("payment_revenue", lit(0))
    billed = coalesce(col("items_total") + col("freight_total"), lit(0))
    issue = (
        when(isnull("is_listed"), "no_order")
        .when(isnull("order_revenue"), "no_rows")
        .when(col("n_payment_rows") == 0, "no_payment")
        .when(col("n_item_rows") == 0, "no_items")
        .when(paid <= 0, "not_positive")
        .when(paid > billed, "overpaid")
        .when(paid < billed, "underpaid")
    )
    orders = order_ids.join(revenue, "order_id", "full").select(
        "order_id",
        issue.alias("issue"),
        billed.alias("item_revenue"),
        paid.alias("payment_revenue"),
        (paid - billed).alias("difference"),
    )
    return cast_decimals_to_double(orders.where(col("issue").isNotNull()))


def revenue_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """List orders whose payment and item totals do not reconcile, with the reason."""
    mart = Mart.open(spark, data_dir)
    return find_payment_mismatches(mart.exports["shop_orders"], mart.revenue)


def compute_point_dispersion(
    points: DataFrame, centroids: DataFrame, stray_km: float
) -> DataFrame:
    """Summarize the distances from each zip prefix's valid coordinates to its centroid."""
    lat, lng = col("lat"), col("lng")
    valid_points = points.where(lat.between(-90, 90) & lng.between(-180, 180))
    centroid_lookup = centroids.withColumnsRenamed(
        {"lat": "centre_lat", "lng": "centre_lng"}
    )
    distances = salted_join(
        valid_points, centroid_lookup, ZIP_PREFIX, scatter_by="lat"
    ).select(
        ZIP_PREFIX,
        great_circle_km(lat, lng, col("centre_lat"), col("centre_lng")).alias("km"),
    )
    distance_stats = group_medians(
        stage(distances),
        ZIP_PREFIX,
        ["km"],
        count("*").alias("n_points"),
        count_if(col("km") > stray_km).alias("n_stray"),
        F.max("km").alias("max_km"),
    )
    median_km = col("km").alias("median_km")
    return distance_stats.select(ZIP_PREFIX, "n_points", "n_stray", median_km, "max_km")


def zip_point_spread(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    stray_km: float = 50.0,
) -> DataFrame:
    """Measure the dispersion of addresses around each zip prefix's centroid."""
    mart = Mart.open(spark, data_dir, settings)
    points = address_points(mart.exports["geolocation"], settings)
    return compute_point_dispersion(points, mart.centroids, stray_km)
