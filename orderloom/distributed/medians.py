"""Exact medians per group, including groups whose values do not fit in a single task.

Spark's ``median`` counts every distinct value of a group in memory. For a large group, a
fixed-accuracy quantile sketch gives bounds that are guaranteed to contain the middle values.
Values outside the bounds are clamped to them and stored as counts, which preserves the median.
Only the few percent strictly inside are retained, and the process repeats until they fit within
the row limit. Each task therefore shuffles one small sketch and a few counts per group,
regardless of group size.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    count_if,
    expr,
    floor,
    get,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    median,
    percentile,
    percentile_approx,
    raise_error,
    stack,
    when,
)

from orderloom.distributed.joins import salted_join
from orderloom.distributed.sizing import is_small
from orderloom.sources.staging import release, stage

# Session config key and default for the row count above which a group is considered large.
LARGE_GROUP_OPTION = "spark.orderloom.largeGroupRows"
LARGE_GROUP_ROWS = 50_000
# Number of equal quantile intervals per sketch. Rank error is at most a quarter of an interval.
QUANTILE_STEPS = 128
ACCURACY = 4 * QUANTILE_STEPS


def group_medians(
    df: DataFrame,
    key: str,
    columns: Sequence[str],
    *aggregates: Column,
    large_group_rows: int | None = None,
) -> DataFrame:
    """Return one row per ``key`` with the median of each column and any extra ``aggregates``.

    Each median keeps its source column's name. Nulls are ignored, and an even count gives the
    mean of the two middle values. ``key`` must not be null. ``df`` is scanned up to three times,
    so it should be narrow and cheap to read.
    """

    def aggregate_directly(input_df: DataFrame) -> DataFrame:
        return input_df.groupBy(key).agg(
            *(median(name).alias(name) for name in columns), *aggregates
        )

    if is_small(df):
        return aggregate_directly(df)
    conf = df.sparkSession.conf
    max_rows = large_group_rows or int(
        conf.get(LARGE_GROUP_OPTION, str(LARGE_GROUP_ROWS))
    )
    large_keys = stage(
        df.groupBy(key).agg(count("*").alias("_size")).where(col("_size") > max_rows)
    )
    if large_keys.isEmpty():
        return aggregate_directly(df)
    with_group_size = salted_join(df, large_keys, key, "left")
    small_group_stats = aggregate_directly(with_group_size.where(isnull("_size")))
    large_groups = stage(with_group_size.where(isnotnull("_size")))

    values = large_groups.unpivot(key, list(columns), "column", "value").where(
        "value IS NOT NULL"
    )
    medians = (
        _compress_values(values, key, max_rows)
        .groupBy(key)
        .agg(*map(_weighted_median, columns))
    )
    extra_aggregates = (
        large_groups.groupBy(key)
        .agg(F.max("_size").alias("_size"), *aggregates)
        .drop("_size")
    )
    large_group_stats = stage(extra_aggregates.join(medians, key, "left"))
    release(large_groups)
    return small_group_stats.unionByName(large_group_stats)


def _weighted_median(name: str) -> Column:
    value = when(col("column") == name, col("value"))
    return percentile(value, 0.5, col("weight")).alias(name)


def _compress_values(values: DataFrame, key: str, max_rows: int) -> DataFrame:
    """Compress each key and ``column`` to (``value``, ``weight``) rows that preserve the median."""
    group_cols = [key, "column"]
    value = col("value")
    is_low = value <= col("low")
    is_inside = (value > col("low")) & (value < col("high"))
    boundary_dfs = []
    median_ranks = None
    n_inside = max_rows + 1
    while n_inside > max_rows:
        with_bounds = salted_join(
            values,
            _estimate_median_bounds(values, group_cols, median_ranks),
            group_cols,
            scatter_by="value",
        )
        counts = stage(
            with_bounds.groupBy(*group_cols, "low", "high", "middle").agg(
                when(_bounds_contain_median(), count_if(is_low))
                .otherwise(raise_error("A sketch missed the median"))
                .alias("n_low"),
                count_if(is_inside).alias("n_inside"),
                count_if(~is_low & ~is_inside).alias("n_high"),
            )
        )
        weighted_bounds = stack(lit(2), "low", "n_low", "high", "n_high").alias(
            "value", "weight"
        )
        boundary_dfs.append(counts.select(*group_cols, weighted_bounds))
        median_ranks = counts.select(
            *group_cols, (col("middle") - col("n_low")).alias("middle")
        )
        previous_values = values
        values = stage(with_bounds.where(is_inside).select(values.columns))
        release(previous_values)
        n_inside = counts.agg(F.max("n_inside")).first()[0] or 0
    return reduce(
        DataFrame.unionByName, boundary_dfs, values.withColumn("weight", lit(1))
    )


def _estimate_median_bounds(
    values: DataFrame, group_cols: Sequence[str], median_ranks: DataFrame | None
) -> DataFrame:
    """Return each group's zero-based median rank in ``values`` (``middle``) and bounds on the median."""
    fractions = expr(
        f"array({', '.join(f'{step / QUANTILE_STEPS}D' for step in range(QUANTILE_STEPS + 1))})"
    )
    sketches = values.groupBy(*group_cols).agg(
        count("*").alias("n"),
        percentile_approx("value", fractions, ACCURACY).alias("marks"),
    )
    if median_ranks is None:
        sketches = sketches.withColumn("middle", (col("n") - 1) / 2)
    else:
        sketches = sketches.join(median_ranks, list(group_cols))

    def get_quantile(step: Column) -> Column:
        return get(
            "marks", least(greatest(step, lit(0)), lit(QUANTILE_STEPS)).cast("int")
        )

    low = get_quantile(floor(floor("middle") / col("n") * QUANTILE_STEPS) - 1)
    high = get_quantile(ceil((ceil("middle") + 1) / col("n") * QUANTILE_STEPS) + 1)
    return stage(
        sketches.select(*group_cols, "middle", low.alias("low"), high.alias("high"))
    )


def _bounds_contain_median() -> Column:
    """Return an aggregate that uses exact counts to check that no middle value is out of bounds."""
    value, zero = col("value"), lit(0)
    max_below = greatest(floor("middle"), zero)
    max_above = greatest(count("*") - 1 - ceil("middle"), zero)
    n_below = count_if(value < col("low"))
    n_above = count_if(value > col("high"))
    return (n_below <= max_below) & (n_above <= max_above)
