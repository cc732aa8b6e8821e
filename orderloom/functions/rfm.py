"""Column expressions for RFM quintiles, segments, churn and customer lifetime value."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    expr,
    greatest,
    lit,
    when,
)

from orderloom.settings import Settings

QUINTILES = 5
DAYS_PER_YEAR = 365.25

# (segment label, SQL condition) pairs in priority order. The first matching rule applies.
SEGMENT_RULES = (
    ("Champions", "R_score >= 4 AND F_score >= 4 AND M_score >= 4"),
    ("Loyal Customers", "R_score >= 3 AND F_score >= 3 AND M_score >= 3"),
    ("New / Promising", "R_score >= 4 AND F_score <= 2"),
    ("At Risk (High Value)", "R_score <= 2 AND F_score >= 4 AND M_score >= 4"),
    ("At Risk", "R_score <= 2 AND F_score >= 3"),
    ("Lost / Hibernating", "R_score <= 2 AND F_score <= 2 AND M_score <= 2"),
    ("Needs Attention", "TRUE"),
)
SEGMENTS = tuple(label for label, _ in SEGMENT_RULES)


def segment_label() -> Column:
    """Return the segment label based on ``R_score``, ``F_score`` and ``M_score``."""
    return coalesce(*(when(expr(rule), label) for label, rule in SEGMENT_RULES))


def quintile_ends(population: Column) -> list[Column]:
    """Return the upper bounds of the first four quintiles of the ranks 1 to ``population``.

    Ranks are split into equal-width bins with inclusive upper bounds. This differs from
    ``ntile``: seven ranks map to 1, 1, 2, 3, 4, 5, 5.
    """
    return [
        call_function("div", (population - 1) * i, lit(QUINTILES)) + 1
        for i in range(1, QUINTILES)
    ]


def quintile(value: Column, cutoffs: Iterable[Column]) -> Column:
    """Return the quintile (1 to 5) of a rank or sort key, given four inclusive upper bounds."""
    return sum(((value > cutoff).cast("int") for cutoff in cutoffs), lit(1))


def is_churned(recency_days: Column, settings: Settings) -> Column:
    """Return whether a customer has been inactive for strictly longer than the churn window."""
    return recency_days > settings.churn_window_days


def lifetime_value_if_active(settings: Settings) -> Column:
    """Estimate CLV from customer metrics: average order value * orders per year * lifespan."""
    frequency = col("frequency")
    observed_years = greatest(
        col("tenure_days") / DAYS_PER_YEAR, lit(settings.min_observed_years)
    )
    avg_order_value = col("monetary").cast("double") / frequency
    return avg_order_value * (frequency / observed_years) * settings.lifespan_years
