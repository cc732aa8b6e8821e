"""Estimate the probability that each customer is still active from their purchase history.

This is the BG/NBD model of Fader, Hardie and Lee, "Counting Your Customers the Easy Way" (2005).
Purchase rates follow a Gamma(r, alpha) distribution. After each repeat purchase, a customer drops
out permanently with a probability that follows a Beta(a, b) distribution.
"""

import itertools
import logging
from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    exp,
    greatest,
    lit,
    log1p,
    posexplode,
    when,
)

from orderloom.columns import CUSTOMER_UNIQUE_ID, PURCHASED_AT
from orderloom.functions.dates import day_number
from orderloom.operators.customers import filter_identified_sales
from orderloom.plans.mart import Mart
from orderloom.settings import DEFAULT_SETTINGS, Settings
from orderloom.sources.literals import array_literal
from orderloom.sources.staging import stage

log = logging.getLogger(__name__)

PURCHASE_SUMMARY_COLUMNS = ("repeat_days", "last_day", "age_days")
# The optimizer steps in log space, which keeps the parameters positive.
MAX_STEP = 2.0
FINITE_DIFFERENCE_STEP = 1e-3
MIN_GAIN = 1e-10


class Parameters(NamedTuple):
    """Fitted BG/NBD parameters, with time measured in days."""

    r: float
    alpha: float
    a: float
    b: float


def summarize_purchase_history(purchases: DataFrame, snapshot: Column) -> DataFrame:
    """Compute each customer's frequency, recency and age.

    Frequency is the number of repeat purchase days. Recency and age are the days from the first
    purchase to the last purchase and to the snapshot, respectively.
    """
    purchase_days = (
        filter_identified_sales(purchases)
        .select(CUSTOMER_UNIQUE_ID, day_number(PURCHASED_AT).alias("day"))
        .distinct()
    )
    return purchase_days.groupBy(CUSTOMER_UNIQUE_ID).agg(
        (count("*") - 1).alias("repeat_days"),
        (F.max("day") - F.min("day")).cast("long").alias("last_day"),
        (day_number(snapshot) - F.min("day")).cast("long").alias("age_days"),
    )


def fit(summaries: DataFrame) -> Parameters | None:
    """Return the maximum-likelihood parameters, or ``None`` if there are no repeat customers.

    Customers with identical purchase summaries are aggregated into counts, and each Newton step
    runs one Spark job over those counts.
    """
    summary_counts = stage(
        summaries.groupBy(*PURCHASE_SUMMARY_COLUMNS).agg(count("*").alias("buyers"))
    )
    # Safe to collect: at most one row per calendar day.
    frequency_counts = (
        summary_counts.groupBy("repeat_days").agg(F.sum("buyers")).collect()
    )
    if not any(frequency for frequency, _ in frequency_counts):
        return None
    frequency, n_customers = np.array(frequency_counts).T
    pmf = np.bincount(frequency, weights=n_customers / n_customers.sum())
    tail_probs = np.cumsum(pmf[::-1])[::-1][1:]
    best_log_params = _maximize(
        lambda log_params: _mean_log_likelihood(
            summary_counts, tail_probs, np.exp(log_params)
        ),
        start=np.log(Parameters(r=0.5, alpha=200.0, a=1.0, b=2.0)),
    )
    return Parameters(*np.exp(best_log_params).tolist())


def with_alive_probability(
    summaries: DataFrame, parameters: Parameters | None
) -> DataFrame:
    """Add ``p_alive``. The model assumes no dropout before the first repeat purchase."""
    if parameters is None:
        return summaries.withColumn("p_alive", lit(1.0))
    odds = exp(_dropout_log_odds([lit(value) for value in parameters]))
    return summaries.withColumn("p_alive", coalesce(1 / (1 + odds), lit(1.0)))


def _dropout_log_odds(parameters: Sequence[Column]) -> Column:
    """Return the log-odds that a customer has dropped out, or null without a repeat purchase."""
    r, alpha, a, b = parameters
    frequency, recency, age = map(col, PURCHASE_SUMMARY_COLUMNS)
    inactivity_term = (r + frequency) * log1p((age - recency) / (alpha + recency))
    return when(frequency > 0, F.log(a / (b + (frequency - 1))) + inactivity_term)


def _mean_log_likelihood(
    summary_counts: DataFrame, tail_probs: np.ndarray, candidates: np.ndarray
) -> np.ndarray:
    """Compute the mean log-likelihood per customer for each row of ``candidates`` in one scan.

    The gamma and beta functions reduce to one factor per repeat purchase, so they need only
    ``tail_probs``, where entry ``k`` is the fraction of customers with more than ``k`` repeats.
    """
    candidate = posexplode(array_literal(candidates.tolist(), "array<array<double>>"))
    r, alpha, a, b = (col("candidate")[i] for i in range(len(Parameters._fields)))
    frequency = col("repeat_days")
    age = col("age_days")
    log_odds = col("log_odds")
    alive_term = -r * log1p(age / alpha) - frequency * F.log(alpha + age)
    dropout_term = coalesce(
        greatest(log_odds, lit(0.0)) + log1p(exp(-F.abs(log_odds))), lit(0.0)
    )
    means = (
        summary_counts.select("*", candidate.alias("number", "candidate"))
        .withColumn("log_odds", _dropout_log_odds([r, alpha, a, b]))
        .groupBy("number")
        .agg(F.sum(col("buyers") * (alive_term + dropout_term)) / F.sum("buyers"))
    )
    timing_terms = np.array([mean for _, mean in sorted(means.collect())])
    return timing_terms + [
        _repeat_log_likelihood(Parameters(*row), tail_probs) for row in candidates
    ]


def _repeat_log_likelihood(model: Parameters, tail_probs: np.ndarray) -> float:
    prior_repeats = np.arange(len(tail_probs))
    retention_probs = (model.b + prior_repeats) / (model.a + model.b + prior_repeats)
    return tail_probs @ np.log((model.r + prior_repeats) * retention_probs)


def _maximize(
    objective: Callable[[np.ndarray], np.ndarray], start: np.ndarray
) -> np.ndarray:
    """Run damped Newton ascent on an objective that evaluates many points as cheaply as one.

    Iterates until no step improves the objective. Every accepted step must improve it by a fixed
    minimum, which guarantees termination for any objective that is bounded above.
    """
    best = start
    best_value = -np.inf
    step = np.zeros_like(start)
    while True:
        value, gradient, hessian = _estimate_derivatives(objective, best + step)
        if not value > best_value + MIN_GAIN / 10:
            step = step / 4
            if np.abs(step).max() < FINITE_DIFFERENCE_STEP**2:
                break
            continue
        best, best_value = best + step, value
        # Use absolute eigenvalues so the step ascends instead of heading for a saddle point.
        eigvals, eigvecs = np.linalg.eigh(hessian)
        step = eigvecs @ (eigvecs.T @ gradient / np.maximum(np.abs(eigvals), 1e-8))
        if gradient @ step < MIN_GAIN:
            break
        step = step * min(1.0, MAX_STEP / np.abs(step).max())
    return best


def _estimate_derivatives(
    objective: Callable[[np.ndarray], np.ndarray], point: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Estimate the value, gradient and Hessian at ``point`` from a local quadratic fit."""
    n_dims = len(point)
    grid = itertools.product((-1, 0, 1), repeat=n_dims)
    offsets = np.array([offset for offset in grid if np.count_nonzero(offset) <= 2])
    design_matrix = np.array(
        [[1, *offset, *np.outer(offset, offset).ravel() / 2] for offset in offsets]
    )
    coeffs = np.linalg.lstsq(
        design_matrix, objective(point + FINITE_DIFFERENCE_STEP * offsets)
    )[0]
    gradient = coeffs[1 : n_dims + 1]
    hessian = coeffs[n_dims + 1 :].reshape(n_dims, n_dims)
    return (
        coeffs[0],
        gradient / FINITE_DIFFERENCE_STEP,
        hessian / FINITE_DIFFERENCE_STEP**2,
    )


def customer_alive_probability(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Estimate each customer's probability of being active, in place of a fixed churn window."""
    mart = Mart.open(spark, data_dir, settings)
    summaries = stage(summarize_purchase_history(mart.purchases, mart.snapshot))
    parameters = fit(summaries)
    log.info("Fitted BG/NBD model: %s", parameters)
    return with_alive_probability(summaries, parameters)
