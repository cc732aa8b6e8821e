"""Feature engineering and the train/holdout split for the buyer models."""

from collections.abc import Iterable, Mapping

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    greatest,
    lit,
    log,
    log1p,
    stddev_pop,
    when,
    xxhash64,
)

from orderloom.columns import CUSTOMER_UNIQUE_ID
from orderloom.functions.dates import add_days
from orderloom.operators.customers import split_totals_at_cutoff, with_customer_metrics
from orderloom.settings import DEFAULT_SETTINGS, Settings

FEATURES = (
    "recency",
    "log_recency",
    "log_frequency",
    "repeats",
    "log_tenure",
    "log_order_value",
)
HOLDOUT_SHARE = 0.2


def past_buyers(
    sales: DataFrame, snapshot: Column, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return buyer metrics as of one churn window before the snapshot, plus later purchase totals.

    Only ``later_orders`` and ``later_revenue`` include sales after that cutoff. ``is_holdout``
    depends only on a hash of the buyer ID, so it is deterministic and independent of the outcome.
    """
    cutoff = add_days(snapshot, -settings.days_to_churn)
    totals = (
        split_totals_at_cutoff(sales, cutoff)
        .where(col("frequency") > 0)
        .drop("latest_purchase")
    )
    is_holdout = F.abs(xxhash64(CUSTOMER_UNIQUE_ID) / 2.0**63) < HOLDOUT_SHARE
    return with_customer_metrics(totals, cutoff, settings).withColumn(
        "is_holdout", is_holdout
    )


def with_features(buyers: DataFrame) -> DataFrame:
    """Add ``FEATURES`` to customer metrics. Log transforms dampen outliers like trade accounts."""
    feature_exprs = [
        col("recency_days").cast("double"),
        log1p("recency_days"),
        log("frequency"),
        (col("frequency") > 1).cast("double"),
        log1p("tenure_days"),
        log_amount("avg_order_value"),
    ]
    return buyers.withColumns(dict(zip(FEATURES, feature_exprs, strict=True)))


def as_vector(columns: Iterable[Column | str]) -> Column:
    """Assemble numeric columns into a feature vector."""
    return array_to_vector(array(*columns))


def linear_score(
    model: LogisticRegressionModel | GeneralizedLinearRegressionModel,
) -> Column:
    """Compute the linear predictor over ``FEATURES`` with column arithmetic, not ``transform``."""
    weights = zip(FEATURES, model.coefficients.toArray().tolist(), strict=True)
    return sum((col(name) * weight for name, weight in weights), lit(model.intercept))


def log_amount(column: str) -> Column:
    """Return ``log1p`` of an amount, clipping negative values (net refunds) to 0."""
    return log1p(greatest(col(column).cast("double"), lit(0.0)))


def standardize_features(
    df: DataFrame, features: Mapping[str, Column]
) -> dict[str, Column]:
    """Scale features to zero mean and unit variance over ``df``, omitting constant features."""
    feature_stats = df.agg(
        *(
            when(F.min(expr) < F.max(expr), array(avg(expr), stddev_pop(expr)))
            for expr in features.values()
        )
    ).first()
    return {
        name: (expr - mean_std[0]) / mean_std[1]
        for (name, expr), mean_std in zip(features.items(), feature_stats, strict=True)
        if mean_std
    }
