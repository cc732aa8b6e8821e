"""Recency, frequency and monetary (RFM) scores.

Buyers are ranked by each measure, with ties broken by buyer ID, and split into quintiles. Most
buyers have one order, so their frequency score reflects their ID rather than their behaviour.

Scoring needs only the twelve quintile cutoffs, not a full ranking. Finding the cutoffs shuffles a
small part of the table, and applying them requires no shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    concat,
    get,
    posexplode,
    sort_array,
    struct,
    when,
)

from orderloom.columns import CUSTOMER_UNIQUE_ID, SEGMENT
from orderloom.distributed.ranking import (
    select_keys_near_ranks,
    rank_rows,
    select_rows_at_ranks,
)
from orderloom.distributed.sizing import collect_as_literal
from orderloom.functions.numbers import TOTAL_TYPE
from orderloom.functions.rfm import QUINTILES, quintile, quintile_ends, segment_label

MEASURES = ("recency_days", "frequency", "monetary")
RANK_COLUMNS = ("recency_rank", "frequency_rank", "monetary_rank")


def with_rfm_scores(metrics: DataFrame) -> DataFrame:
    """Add R, F and M scores, the combined RFM code and the segment to staged customer metrics."""
    return apply_quintile_cutoffs(
        metrics, collect_as_literal(compute_quintile_cutoffs(metrics))
    )


def compute_quintile_cutoffs(
    metrics: DataFrame, *group_columns: str, tolerance: float = 0.0
) -> DataFrame:
    """Return one row per group with ``cuts``: each measure's (value, buyer ID) quintile cutoffs.

    With a ``tolerance``, a cutoff may exceed its exact rank by up to that fraction of the buyers.
    """
    rank_args = (
        _unpivot_measures(metrics, *group_columns),
        [*group_columns, "measure"],
        ["value", CUSTOMER_UNIQUE_ID],
        quintile_ends,
    )
    cutoff_rows = (
        select_keys_near_ranks(*rank_args, tolerance)
        if tolerance
        else select_rows_at_ranks(*rank_args)
    )
    cutoff = struct("measure", "pick", struct("value", CUSTOMER_UNIQUE_ID).alias("key"))
    return cutoff_rows.groupBy(*group_columns).agg(
        sort_array(collect_list(cutoff))["key"].alias("cuts")
    )


def apply_quintile_cutoffs(metrics: DataFrame, cutoffs: Column) -> DataFrame:
    """Score and segment buyers using the ``cutoffs`` from :func:`compute_quintile_cutoffs`."""
    cutoffs_per_measure = QUINTILES - 1
    quintiles = [
        quintile(
            struct(col(measure).cast(TOTAL_TYPE).alias("value"), CUSTOMER_UNIQUE_ID),
            [
                get(cutoffs, measure_index * cutoffs_per_measure + i)
                for i in range(cutoffs_per_measure)
            ],
        )
        for measure_index, measure in enumerate(MEASURES)
    ]
    return _assign_scores(metrics, quintiles)


def rank_customers(metrics: DataFrame) -> DataFrame:
    """Compute each buyer's exact rank per measure, and the resulting RFM scores and segment."""
    ranked = rank_rows(
        _unpivot_measures(metrics), ["measure"], ["value", CUSTOMER_UNIQUE_ID]
    )
    ranks = ranked.groupBy(CUSTOMER_UNIQUE_ID).agg(
        F.max("group_size").alias("n_buyers"),
        *(
            F.max(when(col("measure") == measure_index, col("rank"))).alias(name)
            for measure_index, name in enumerate(RANK_COLUMNS)
        ),
    )
    cutoff_ranks = quintile_ends(col("n_buyers"))
    return _assign_scores(
        ranks, [quintile(col(name), cutoff_ranks) for name in RANK_COLUMNS]
    ).drop("n_buyers")


def _unpivot_measures(metrics: DataFrame, *group_columns: str) -> DataFrame:
    values = array(*(col(measure).cast(TOTAL_TYPE) for measure in MEASURES))
    return metrics.select(
        *group_columns, CUSTOMER_UNIQUE_ID, posexplode(values).alias("measure", "value")
    )


def _assign_scores(buyers: DataFrame, quintiles: Sequence[Column]) -> DataFrame:
    recency, frequency, monetary = quintiles
    # Invert the recency quintile, since fewer days since the last purchase is better.
    scores = {
        "R_score": QUINTILES + 1 - recency,
        "F_score": frequency,
        "M_score": monetary,
    }
    rfm_code = concat(*(col(name).cast("string") for name in scores))
    return buyers.withColumns(scores).withColumns(
        {"RFM_score": rfm_code, SEGMENT: segment_label()}
    )
