"""Helpers for time series already aggregated to one row per day or month."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    lead,
    row_number,
    sequence,
    when,
)


def fill_gaps(
    series: DataFrame,
    group_cols: Sequence[str],
    period_col: str,
    *,
    last: Column,
    first: Column | None = None,
    zero: Sequence[str] = (),
    blank: Sequence[str] = (),
) -> DataFrame:
    """Add a row for each missing integer ``period_col`` value in each group, through ``last``.

    Each group starts at ``first`` if given, otherwise at its earliest period. Every row is exploded
    to cover the gap after it, which avoids a calendar table join. In added rows, the ``zero``
    columns are 0, the ``blank`` columns are null and the rest are copied from the source row.
    """
    window = Window.partitionBy(*group_cols).orderBy(period_col)
    period = col(period_col)
    start = period
    if first is not None:
        start = when(row_number().over(window) == 1, first).otherwise(period)
    end = coalesce(lead(period).over(window) - 1, last)
    is_original = col("_step") == period
    return (
        series.withColumn("_steps", sequence(start, end))
        .withColumn("_step", explode("_steps"))
        .withColumns(
            {
                **{name: when(is_original, col(name)).otherwise(0) for name in zero},
                **{name: when(is_original, col(name)) for name in blank},
                period_col: col("_step"),
            }
        )
        .drop("_steps", "_step")
    )
