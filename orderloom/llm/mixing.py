"""Mix sources to target weights by systematic sampling, using only built-in DataFrame functions.

Within a source, the cumulative sum of expected copies gives each document an interval. All
intervals are shifted by one random offset, and a document is sampled once per integer in its
interval. Documents are ordered by size, so a source misses its target by less than its longest
document.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    explode,
    floor,
    get,
    greatest,
    least,
    lit,
    map_from_arrays,
    regexp_count,
    sequence,
    spark_partition_id,
    struct,
    substr,
    try_divide,
    try_element_at,
    when,
    xxhash64,
)

from orderloom.distributed.joins import salted_join
from orderloom.llm.training import uniform
from orderloom.llm.words import WORD_PATTERN
from orderloom.sources.staging import stage

# Maps a source's name and 0-based rank (code point order, nulls last) to its weight.
WeightFn = Callable[[Column, Column], Column]

# Decimal prefix sums are exact, so results do not depend on partition boundaries.
EXACT_DECIMAL_TYPE = "decimal(20,12)"


def weights_by_name(weights: Mapping[str, float], default: float = 0.0) -> WeightFn:
    """Look up weights by source name, using ``default`` for unlisted and null sources."""

    def get_weight(source: Column, _rank: Column) -> Column:
        values = lit([float(weight) for weight in weights.values()])
        weight_map = map_from_arrays(lit(list(weights)), values)
        return coalesce(try_element_at(weight_map, source), lit(default))

    return get_weight


def round_robin_weights(weights: Sequence[float]) -> WeightFn:
    """Assign ``weights`` to sources in rank order, cycling as needed."""
    return lambda _source, rank: get(
        lit(list(weights)), (rank % len(weights)).cast("int")
    )


def plan_mix(
    docs: DataFrame,
    weight_fn: WeightFn,
    budget: float = 1.0,
    max_copies: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Return ``doc_id``, ``size``, ``source_size``, ``target`` and ``copies`` for each document.

    Sizes are word counts, with 0 for null text. ``budget`` times the total word count is allocated
    to sources by weight, treating null as its own source. Each target is capped at ``max_copies``
    times the source size, and the excess is redistributed. Sources with no words or zero weight are
    not sampled. Rows with a null id are dropped, and duplicate ids keep only the longest row.
    """
    text = coalesce(col("text").cast("string"), lit(""))
    size = regexp_count(text, lit(WORD_PATTERN)).cast("long")
    # Non-null join key that preserves the source sort order, with nulls last.
    key = coalesce(concat(lit("+"), col("source").cast("string")), lit("~"))
    doc_sizes = stage(
        docs.where(col("doc_id").isNotNull())
        .select("doc_id", struct(size.alias("size"), key.alias("key")).alias("row"))
        .groupBy("doc_id")
        .agg(F.max("row").alias("row"))
        .select("doc_id", "row.*")
    )
    targets = _compute_source_targets(doc_sizes, weight_fn, budget, max_copies)
    expected = coalesce(try_divide("target", "source_size"), lit(0.0)).cast(
        EXACT_DECIMAL_TYPE
    )
    intervals = salted_join(doc_sizes, targets, "key", scatter_by="doc_id").withColumns(
        {"expected": expected, "draw": xxhash64("doc_id", lit(seed))}
    )
    intervals = with_exclusive_prefix_sum(
        intervals, "key", ["size", "draw", "doc_id"], "expected"
    )
    start = col("before") + uniform("key", lit(seed)).cast(EXACT_DECIMAL_TYPE)
    copies = (floor(start + col("expected")) - floor(start)).cast("int")
    return intervals.select(
        "doc_id", "size", "source_size", "target", copies.alias("copies")
    )


def apply_mix(docs: DataFrame, plan: DataFrame, copy_col: str = "copy") -> DataFrame:
    """Replicate each row of ``docs`` according to ``plan``, with a 0-based index in ``copy_col``.

    An existing column with that name is replaced.
    """
    sampled = plan.where(col("copies") > 0)
    sampled = sampled.select(
        "doc_id", explode(sequence(lit(0), sampled.copies - 1)).alias(copy_col)
    )
    return docs.drop(copy_col).join(sampled, "doc_id")


def with_exclusive_prefix_sum(
    df: DataFrame, group_col: str, order_cols: list[str], value_col: str
) -> DataFrame:
    """Add ``before``, the sum of ``value_col`` over the preceding rows in each group.

    Range partitioning keeps partitions balanced even when groups are skewed. Each partition is
    summed independently, and only the partition totals are combined.
    """
    partitioned = stage(
        df.repartitionByRange(group_col, *order_cols).withColumn(
            "slice", spark_partition_id()
        )
    )
    zero = lit(0).cast(df.schema[value_col].dataType)

    def sum_preceding(column: str, window: Window) -> Column:
        total = F.sum(column).over(window.rowsBetween(Window.unboundedPreceding, -1))
        return coalesce(total, zero).cast("decimal(30,12)")

    totals = partitioned.groupBy(group_col, "slice").agg(
        F.sum(value_col).alias("total")
    )
    offset = sum_preceding("total", Window.partitionBy(group_col).orderBy("slice"))
    offsets = totals.select(group_col, "slice", offset.alias("before"))
    local_sum = sum_preceding(
        value_col, Window.partitionBy(group_col, "slice").orderBy(*order_cols)
    )
    return partitioned.join(offsets, [group_col, "slice"]).withColumn(
        "before", col("before") + local_sum
    )


def _compute_source_targets(
    doc_sizes: DataFrame, weight_fn: WeightFn, budget: float, max_copies: int
) -> DataFrame:
    """Return ``source_size`` and ``target`` for each source ``key``."""
    sources = doc_sizes.groupBy("key").agg(
        F.sum("size").alias("source_size"), lit(1).alias("one")
    )
    ranked = with_exclusive_prefix_sum(sources, "one", ["key"], "one")
    name = when(col("key") != "~", substr("key", lit(2)))
    weight = greatest(
        weight_fn(name, col("before").cast("long")).cast("double"), lit(0.0)
    )
    sources = stage(ranked.select("key", "source_size", weight.alias("weight")))

    cap = col("source_size") * max_copies
    scale = 0.0
    # Water-filling: fix saturated sources at their cap and reallocate the rest until convergence.
    while True:
        is_capped = col("weight") * scale >= cap
        total_size, capped_size, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(when(is_capped, cap).otherwise(0)),
            F.sum(when(~is_capped, col("weight"))),
        ).first()
        next_scale = (
            (budget * total_size - capped_size) / uncapped_weight
            if uncapped_weight
            else scale
        )
        if next_scale <= scale:
            break
        scale = next_scale
    target = least(col("weight") * scale, cap.cast("double"))
    return sources.select("key", "source_size", target.alias("target"))
