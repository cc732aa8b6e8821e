"""Churn model training, scoring and factor analysis."""

import logging
import math
from datetime import UTC, datetime

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, exp, lit

from orderloom.columns import CUSTOMER_UNIQUE_ID
from orderloom.functions.numbers import safe_divide, share
from orderloom.models.features import (
    FEATURES,
    as_vector,
    linear_score,
    log_amount,
    past_buyers,
    standardize_features,
    with_features,
)
from orderloom.plans.mart import Mart
from orderloom.settings import DEFAULT_SETTINGS, Settings
from orderloom.sources.filesystem import matching_paths
from orderloom.sources.literals import create_literal_df
from orderloom.sources.pinned import pin_settings
from orderloom.sources.staging import stage, get_temp_path

log = logging.getLogger(__name__)

MODEL_FOLDER = "churn_model"


def build_churn_examples(mart: Mart) -> DataFrame:
    """Build and stage features as of one churn window before the snapshot, with churn labels."""
    buyers = with_features(past_buyers(mart.sales, mart.snapshot, mart.settings))
    label = (col("later_orders") == 0).alias("is_churned")
    return stage(buyers.select(CUSTOMER_UNIQUE_ID, label, "is_holdout", *FEATURES))


def train_churn_model(examples: DataFrame, path: str) -> LogisticRegressionModel | None:
    """Fit a logistic regression on the training set, evaluate it on the holdout set, and save it.

    Each model is saved to its own directory under ``path``, so scoring can run during training.
    Returns ``None`` if the history is too short to produce any training examples.
    """
    train_df = examples.where("NOT is_holdout").withColumn(
        "label", col("is_churned").cast("int")
    )
    if train_df.isEmpty():
        log.warning("No buyer is old enough to learn churn from")
        return None
    regression = LogisticRegression(regParam=0.001, maxIter=30, tol=1e-5)
    model = regression.fit(train_df.withColumn("features", as_vector(FEATURES)))
    log.info(
        "Held-out quality: %s",
        evaluate_churn_predictions(
            with_churn_probability(examples.where("is_holdout"), model)
        ),
    )
    model.save(f"{path}/{datetime.now(UTC):%Y%m%d-%H%M%S-%f}")
    return model


def load_churn_model(spark: SparkSession, path: str) -> LogisticRegressionModel | None:
    """Load the latest fully written model under ``path``, or return ``None`` if there is none."""
    success_marker = "/data/_SUCCESS"
    marker_paths = matching_paths(spark, f"{path}/*{success_marker}")
    return (
        LogisticRegressionModel.load(marker_paths[-1].removesuffix(success_marker))
        if marker_paths
        else None
    )


def with_churn_probability(
    buyers: DataFrame, model: LogisticRegressionModel | None
) -> DataFrame:
    """Add ``churn_probability`` from the feature columns, or null if ``model`` is ``None``."""
    log_odds = lit(None).cast("double") if model is None else linear_score(model)
    return buyers.withColumn("churn_probability", 1 / (1 + exp(-log_odds)))


def evaluate_churn_predictions(predictions: DataFrame) -> dict[str, float | None]:
    """Return the model AUC, a recency-only baseline AUC, and predicted and actual churn rates."""
    calibration = predictions.agg(
        avg("churn_probability").alias("mean_probability"),
        share("is_churned").alias("churned_share"),
    )
    return {
        "auc": _area_under_roc(predictions, F.round("churn_probability", 4)),
        "recency_auc": _area_under_roc(predictions, col("recency")),
        **calibration.first().asDict(),
    }


def _area_under_roc(predictions: DataFrame, score: Column) -> float | None:
    """Compute the ROC AUC against the churn label. ``score`` must have low cardinality."""
    churned = col("churned")
    active = col("active")
    counts = predictions.groupBy(score.alias("score")).agg(
        count_if("is_churned").cast("double").alias("churned"),
        count_if(~col("is_churned")).cast("double").alias("active"),
    )
    active_below = F.sum(active).over(Window.orderBy("score")) - active / 2
    concordant_pairs = counts.withColumn("won", churned * active_below)
    return concordant_pairs.agg(
        safe_divide(F.sum("won"), F.sum(churned) * F.sum(active))
    ).first()[0]


def _model_path(
    spark: SparkSession, data_dir: str, settings: Settings, output_dir: str | None
) -> str:
    """Return the model directory. Without ``output_dir``, use a temp path keyed by the inputs."""
    if output_dir is None:
        return get_temp_path(spark, MODEL_FOLDER, owner=f"{data_dir} {settings}")
    path = f"{output_dir}/{MODEL_FOLDER}"
    pin_settings(spark, path, settings, ignore=["snapshot"])
    return path


def churn_prediction(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Train the churn model, save it under ``output_dir``, and return its backtest per buyer.

    If all buyers are in the holdout set, no model is trained and the probability defaults to 0.5.
    """
    path = _model_path(spark, data_dir, settings, output_dir)
    examples = build_churn_examples(Mart.open(spark, data_dir, settings))
    backtest = with_churn_probability(examples, train_churn_model(examples, path))
    return backtest.drop(*FEATURES).fillna(0.5, "churn_probability")


def churn_risk_scoring(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Return each active buyer's churn probability and value at risk for the next churn window.

    Loads the model saved under ``output_dir``, training one first only if there is none. If the
    history is too short to train on, the probability and value at risk are null.
    """
    mart = Mart.open(spark, data_dir, settings)
    path = _model_path(spark, data_dir, settings, output_dir)
    model = load_churn_model(spark, path)
    if model is None:
        train_churn_model(build_churn_examples(mart.stage_sales()), path)
        model = load_churn_model(spark, path)
    active_buyers = with_features(mart.customer_values.where("NOT is_churned"))
    value_at_risk = (col("churn_probability") * col("CLV_projected")).alias(
        "value_at_risk"
    )
    return with_churn_probability(active_buyers, model).select(
        CUSTOMER_UNIQUE_ID,
        "recency_days",
        "frequency",
        "CLV_projected",
        "churn_probability",
        value_at_risk,
    )


def compute_churn_odds_ratios(buyers: DataFrame) -> DataFrame:
    """Compute the churn odds ratio per standard deviation of each feature.

    Fits an unregularized logistic regression on the output of :func:`past_buyers`.
    Constant features have an odds ratio of 1. The rest are null if all buyers have the same label.
    """
    features = {
        "recency": col("recency_days"),
        "frequency": F.log("frequency"),
        "monetary": log_amount("monetary"),
        "tenure": col("tenure_days"),
    }
    label = (col("later_orders") == 0).cast("int").alias("label")
    examples = stage(
        buyers.select(label, *(expr.alias(name) for name, expr in features.items()))
    )
    n_buyers, n_churned = examples.agg(count("*"), count_if(col("label") == 1)).first()
    scaled_features = standardize_features(
        examples, {name: col(name) for name in features}
    )

    odds_ratios = {
        "intercept": None,
        **{name: None if name in scaled_features else 1.0 for name in features},
    }
    if 0 < n_churned < n_buyers and scaled_features:
        regression = GeneralizedLinearRegression(family="binomial", tol=1e-9)
        model = regression.fit(
            examples.withColumn("features", as_vector(scaled_features.values()))
        )
        weights = zip(
            ["intercept", *scaled_features],
            [model.intercept, *model.coefficients],
            strict=True,
        )
        odds_ratios |= {term: math.exp(min(weight, 700)) for term, weight in weights}
    elif 0 < n_churned < n_buyers:
        odds_ratios["intercept"] = n_churned / (n_buyers - n_churned)
    rows = (
        {"term": term, "odds_ratio": odds_ratios[term], "n_customers": n_buyers}
        for term in odds_ratios
    )
    schema = "term string, odds_ratio double, n_customers bigint"
    return create_literal_df(buyers.sparkSession, rows, schema)


def churn_factors(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the churn odds ratios for recency, frequency, spend and tenure."""
    mart = Mart.open(spark, data_dir, settings)
    return compute_churn_odds_ratios(past_buyers(mart.sales, mart.snapshot, settings))
