"""Zip prefix coordinates and customer geocoding."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from orderloom.columns import ZIP_PREFIX
from orderloom.distributed.joins import salted_join
from orderloom.distributed.medians import group_medians
from orderloom.functions.parsing import parse_coordinate, pad_zip
from orderloom.settings import DEFAULT_SETTINGS, Settings


def address_points(
    geolocation: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the padded zip prefix, ``lat`` and ``lng`` of each address with a non-null prefix."""
    return geolocation.where(col(ZIP_PREFIX).isNotNull()).select(
        pad_zip(ZIP_PREFIX, settings.zip_width).alias(ZIP_PREFIX),
        parse_coordinate("geolocation_lat").alias("lat"),
        parse_coordinate("geolocation_lng").alias("lng"),
    )


def compute_median_coordinates(points: DataFrame) -> DataFrame:
    """Compute median coordinates per zip prefix, which are robust to swapped or mistyped values."""
    return group_medians(points, ZIP_PREFIX, ["lat", "lng"])


def geocode_customers(
    customers: DataFrame, centroids: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Add ``lat`` and ``lng`` to each customer record by zip prefix, or null if unmatched."""
    padded_zip = pad_zip("customer_zip_code_prefix", settings.zip_width)
    customers_with_zip = customers.withColumn(ZIP_PREFIX, padded_zip)
    geocoded = salted_join(
        customers_with_zip, centroids, ZIP_PREFIX, "left", scatter_by="customer_id"
    )
    return geocoded.drop(ZIP_PREFIX)
