"""Reports on RFM segments and customer transitions between them."""

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, when

from orderloom.columns import CUSTOMER_UNIQUE_ID, SEGMENT, STATE
from orderloom.distributed.ranking import select_top_k
from orderloom.distributed.sizing import collect_as_literal
from orderloom.functions.dates import add_days, full_days_between
from orderloom.functions.numbers import (
    cast_decimals_to_double,
    safe_divide,
    sum_rounded_amounts,
)
from orderloom.functions.rfm import SEGMENTS
from orderloom.operators.customers import split_totals_at_cutoff
from orderloom.operators.scoring import (
    apply_quintile_cutoffs,
    compute_quintile_cutoffs,
    with_rfm_scores,
)
from orderloom.plans.mart import Mart
from orderloom.settings import DEFAULT_SETTINGS, Settings
from orderloom.sources.literals import create_literal_df
from orderloom.sources.staging import stage

NO_SEGMENT = "none"


def _n_customers() -> Column:
    return count("*").alias("n_customers")


def count_segments(customers: DataFrame) -> DataFrame:
    """Count customers per segment and rank the segments by descending size."""
    counts = customers.groupBy(SEGMENT).agg(_n_customers())
    return select_top_k(counts, len(SEGMENTS), [desc("n_customers"), SEGMENT])


def segment_counts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Report the number of customers in each segment."""
    return count_segments(Mart.open(spark, data_dir, settings).segments)


def scatter_points(customers: DataFrame) -> DataFrame:
    """Count customers by recency, frequency and segment, so that a chart draws each point once."""
    return customers.groupBy("recency_days", "frequency", SEGMENT).agg(_n_customers())


def recency_frequency(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the data for the recency vs. frequency scatter plot."""
    return scatter_points(Mart.open(spark, data_dir, settings).segments)


def value_by_segment(customers: DataFrame) -> DataFrame:
    """Compute total and mean CLV per segment, including churned customers at a projected CLV of 0."""
    totals = customers.groupBy(SEGMENT).agg(
        _n_customers(),
        sum_rounded_amounts("CLV_historical").alias("total_clv_historical"),
        sum_rounded_amounts("CLV_projected").alias("total_clv_projected"),
    )
    return cast_decimals_to_double(totals).withColumns(
        {
            "avg_clv_historical": safe_divide("total_clv_historical", "n_customers"),
            "avg_clv_projected": safe_divide("total_clv_projected", "n_customers"),
        }
    )


def segment_clv(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Report total and average customer lifetime value per segment."""
    return value_by_segment(Mart.open(spark, data_dir, settings).segments)


def value_by_segment_and_state(customers: DataFrame) -> DataFrame:
    """Sum historical CLV by segment and home state, with each state's share of the segment total."""
    totals = customers.groupBy(SEGMENT, STATE).agg(
        _n_customers(), sum_rounded_amounts("CLV_historical").alias("clv")
    )
    segment_total = F.sum("clv").over(Window.partitionBy(SEGMENT))
    return cast_decimals_to_double(
        totals.withColumn("share", safe_divide("clv", segment_total))
    )


def clv_treemap(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the data for the customer lifetime value treemap."""
    return value_by_segment_and_state(Mart.open(spark, data_dir, settings).customers)


def count_segment_transitions(
    sales: DataFrame, snapshot: Column, days: int
) -> DataFrame:
    """Count customers by their segment ``days`` before the snapshot and their current segment.

    Both scoring passes read the same staged row per customer, which avoids joining two customer tables.
    """
    cutoff = add_days(snapshot, -days)
    has_prior_orders = col("frequency") > 0
    prior_rfm = stage(split_totals_at_cutoff(sales, cutoff)).withColumn(
        "recency_days", full_days_between("last_purchase_date", cutoff)
    )
    current_rfm = apply_quintile_cutoffs(
        prior_rfm,
        collect_as_literal(compute_quintile_cutoffs(prior_rfm.where(has_prior_orders))),
    ).select(
        CUSTOMER_UNIQUE_ID,
        when(has_prior_orders, col(SEGMENT))
        .otherwise(NO_SEGMENT)
        .alias("from_segment"),
        full_days_between("latest_purchase", snapshot).alias("recency_days"),
        (col("frequency") + col("later_orders")).alias("frequency"),
        (col("monetary") + col("later_revenue")).alias("monetary"),
    )
    transition_groups = with_rfm_scores(current_rfm).groupBy(
        "from_segment", col(SEGMENT).alias("to_segment")
    )
    from_segment_total = F.sum("n_customers").over(Window.partitionBy("from_segment"))
    return transition_groups.agg(_n_customers()).withColumn(
        "share", safe_divide("n_customers", from_segment_total)
    )


def segment_migration(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    days: int = 90,
) -> DataFrame:
    """Report customer transitions between segments over the last ``days`` days."""
    mart = Mart.open(spark, data_dir, settings)
    return count_segment_transitions(mart.sales, mart.snapshot, days)


def project_segments(transitions: DataFrame, steps: int) -> DataFrame:
    """Project segment sizes with the Markov chain defined by :func:`count_segment_transitions`.

    ``transitions`` has at most one row per segment pair. No new customers are added, and a segment
    with no observed outgoing transitions is treated as an absorbing state.
    """
    segment_index = {label: index for index, label in enumerate(SEGMENTS)}
    current_counts = np.zeros(len(SEGMENTS))
    transition_matrix = np.zeros((len(SEGMENTS), len(SEGMENTS)))
    for row in transitions.collect():
        current_counts[segment_index[row.to_segment]] += row.n_customers
        if row.from_segment != NO_SEGMENT:
            transition_matrix[
                segment_index[row.from_segment], segment_index[row.to_segment]
            ] = row.share
    transition_matrix += np.diag(transition_matrix.sum(axis=1) == 0)
    forecast_rows = (
        {"step": step, SEGMENT: label, "expected_customers": expected}
        for step in range(steps + 1)
        for label, expected in zip(
            SEGMENTS, current_counts @ np.linalg.matrix_power(transition_matrix, step)
        )
    )
    schema = f"step int, {SEGMENT} string, expected_customers double"
    return create_literal_df(transitions.sparkSession, forecast_rows, schema)


def segment_forecast(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    days: int = 90,
    steps: int = 8,
) -> DataFrame:
    """Forecast the segment distribution of current customers, assuming recent transition rates hold."""
    return project_segments(segment_migration(spark, data_dir, settings, days), steps)
