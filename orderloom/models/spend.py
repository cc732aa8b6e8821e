"""Buyer spend prediction, a backtested alternative to the lifetime value formula."""

import logging

from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    exp,
    greatest,
    least,
    lit,
    percentile_approx,
    when,
)

from orderloom.columns import CUSTOMER_UNIQUE_ID
from orderloom.functions.numbers import safe_divide
from orderloom.models.features import (
    FEATURES,
    as_vector,
    linear_score,
    past_buyers,
    with_features,
)
from orderloom.plans.mart import Mart
from orderloom.settings import DEFAULT_SETTINGS, Settings
from orderloom.sources.staging import stage

log = logging.getLogger(__name__)


def predict_spend(buyers: DataFrame) -> DataFrame:
    """Return actual and predicted post-cutoff spend for buyers from :func:`past_buyers`.

    Uses Poisson regression, which handles the many zeros and keeps predictions non-negative. The
    target is spend per past order, since the largest trade account would dominate a per-buyer fit.
    """
    actual = col("later_revenue").cast("double").alias("actual_spend")
    examples = stage(
        with_features(buyers).select(
            CUSTOMER_UNIQUE_ID, actual, "is_holdout", "frequency", *FEATURES
        )
    )
    spend_per_order = greatest("actual_spend", lit(0.0)) / col("frequency")
    train_df = examples.where("NOT is_holdout").withColumn(
        "features", as_vector(FEATURES)
    )
    target_mean, target_max = train_df.agg(
        avg(spend_per_order), F.max(spend_per_order)
    ).first()
    if target_mean:
        regression = GeneralizedLinearRegression(
            family="poisson", regParam=0.001, tol=1e-4
        )
        model = regression.fit(
            train_df.withColumn("label", spend_per_order / target_mean)
        )
        # Cap at the training maximum to avoid extrapolating.
        predicted_per_order = least(
            exp(linear_score(model)) * target_mean, lit(target_max)
        )
    else:
        log.warning("No later spend to learn from")
        predicted_per_order = lit(0.0)
    predicted = (predicted_per_order * col("frequency")).alias("predicted_spend")
    return examples.select(CUSTOMER_UNIQUE_ID, "actual_spend", "is_holdout", predicted)


def evaluate_spend_predictions(predictions: DataFrame) -> dict[str, float | None]:
    """Return the top predicted decile's share of spend, the predicted-to-actual ratio and MAE."""
    actual = col("actual_spend")
    predicted = col("predicted_spend")
    top_decile_threshold = predictions.agg(percentile_approx(predicted, 0.9)).first()[0]
    top_decile_spend = when(predicted >= lit(top_decile_threshold), actual)
    metrics = predictions.agg(
        safe_divide(F.sum(top_decile_spend), F.sum(actual)).alias("top_tenth_share"),
        safe_divide(F.sum(predicted), F.sum(actual)).alias("predicted_over_actual"),
        avg(F.abs(predicted - actual)).alias("mean_abs_error"),
    )
    return metrics.first().asDict()


def future_spend_prediction(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Predict each buyer's spend over the last churn window from features as of its start."""
    mart = Mart.open(spark, data_dir, settings)
    predictions = predict_spend(past_buyers(mart.sales, mart.snapshot, settings))
    log.info(
        "Held-out quality: %s",
        evaluate_spend_predictions(predictions.where("is_holdout")),
    )
    return predictions
