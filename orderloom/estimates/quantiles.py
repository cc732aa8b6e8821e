"""Approximate medians, percentiles and quintile scores in a single pass."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, percentile_approx

from orderloom.columns import CUSTOMER_UNIQUE_ID, STATE, ZIP_PREFIX
from orderloom.distributed.sizing import collect_as_literal
from orderloom.functions.numbers import cast_decimals_to_double
from orderloom.operators.locations import address_points
from orderloom.operators.scoring import (
    MEASURES,
    apply_quintile_cutoffs,
    compute_quintile_cutoffs,
)
from orderloom.plans.mart import Mart
from orderloom.settings import DEFAULT_SETTINGS, Settings
from orderloom.sources.staging import stage

# A sketch with accuracy A has a relative rank error of at most 1 / A.
POSITION_ACCURACY = 400
ORDER_VALUE_ACCURACY = 2_000
# Maximum rank error of a score cutoff, as a fraction of all buyers.
RANK_TOLERANCE = 0.01


def estimate_median_coordinates(points: DataFrame) -> DataFrame:
    """Return the point count and median coordinates per zip prefix, within 0.25% rank error."""
    return points.groupBy(ZIP_PREFIX).agg(
        count("*").alias("n_points"),
        *(
            percentile_approx(name, 0.5, POSITION_ACCURACY).alias(name)
            for name in ("lat", "lng")
        ),
    )


def approx_zip_centroids(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Estimate the median coordinates of each zip prefix in a single scan."""
    geolocation = Mart.open(spark, data_dir, settings).exports["geolocation"]
    return estimate_median_coordinates(address_points(geolocation, settings))


def estimate_order_value_percentiles(sales: DataFrame) -> DataFrame:
    """Estimate order value percentiles within 0.05% rank error, by state and overall (null)."""
    fractions = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    order_value = col("order_revenue").cast("double")
    percentiles = percentile_approx(
        order_value, list(fractions.values()), ORDER_VALUE_ACCURACY
    )
    return sales.rollup(STATE).agg(
        count("*").alias("n_sales"),
        *(percentiles[index].alias(name) for index, name in enumerate(fractions)),
    )


def approx_order_value_percentiles(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Estimate p50, p90 and p99 order values to show the distribution behind the average."""
    return estimate_order_value_percentiles(Mart.open(spark, data_dir, settings).sales)


def with_estimated_scores(
    metrics: DataFrame, tolerance: float = RANK_TOLERANCE
) -> DataFrame:
    """Score staged metrics using cutoffs verified by exact counts to be within ``tolerance``.

    Each cutoff is a value plus a buyer id as a tiebreaker. A sketch of the values alone could not
    split the 80% of buyers tied at a frequency of 1.
    """
    return apply_quintile_cutoffs(
        metrics,
        collect_as_literal(compute_quintile_cutoffs(metrics, tolerance=tolerance)),
    )


def approx_rfm_scores(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Estimate RFM scores and segments, exact except for buyers ranked within 1% of a cutoff."""
    metrics = stage(
        Mart.open(spark, data_dir, settings).customer_values.select(
            CUSTOMER_UNIQUE_ID, *MEASURES
        )
    )
    scored = with_estimated_scores(metrics)
    return cast_decimals_to_double(scored.drop("RFM_score"))
