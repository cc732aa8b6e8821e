"""Exact ranks over groups that are too large for one window partition.

Rows are range-partitioned into slices using sampled boundary keys. A row's rank is its row number
within its slice plus the row count of preceding slices. Sampling affects only how balanced the
slices are, never the ranks.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    broadcast,
    col,
    collect_list,
    count,
    exists,
    from_json,
    get,
    lit,
    posexplode,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    when,
)
from pyspark.sql.types import ArrayType

from orderloom.distributed.sizing import is_small, sample_approx_rows
from orderloom.sources.staging import stage

ROWS_PER_SLICE = 10_000
MIN_SLICES = 64
MAX_SLICES = 16_384
FINE_SLICES = 1_024
SAMPLE_ROWS_PER_SLICE = 10


def rank_rows(
    df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Add ``group_size`` and a 1-based ``rank`` by ascending ``order_cols`` within each group.

    The sort key must be non-null and unique within a group, so end ``order_cols`` with an id as a
    tiebreaker; this also splits heavily tied values across slices. Groups must be low-cardinality,
    such as measures or months, since one offset per group and slice is broadcast. ``df`` is
    scanned more than once, so stage it first.
    """
    sliced = _with_slice(df, [*group_cols, *order_cols])
    return _rank_slices(
        sliced, _compute_slice_offsets(sliced, group_cols), group_cols, order_cols
    )


def select_rows_at_ranks(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    get_ranks: Callable[[Column], Sequence[Column]],
) -> DataFrame:
    """Select the rows at a few target ranks per group, shuffling only the slices containing them.

    ``get_ranks`` maps a group's size to its target ranks. The added ``pick`` column is the 0-based
    index of the target a row matches. See :func:`rank_rows` for other columns and requirements.
    """
    target_ranks = array(*get_ranks(col("group_size")))
    if is_small(df):
        ranked = _rank_with_window(df, group_cols, order_cols)
    else:
        sliced = _with_slice(df, [*group_cols, *order_cols])
        offsets = _compute_slice_offsets(sliced, group_cols).where(
            exists(target_ranks, _slice_contains_rank)
        )
        ranked = _rank_slices(sliced, offsets, group_cols, order_cols)
    return (
        ranked.select("*", posexplode(target_ranks).alias("pick", "_wanted"))
        .where(col("rank") == col("_wanted"))
        .drop("_wanted")
    )


def select_keys_near_ranks(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    get_ranks: Callable[[Column], Sequence[Column]],
    tolerance: float,
) -> DataFrame:
    """Approximate :func:`select_rows_at_ranks` with a bounded rank error.

    A selected key's rank may exceed its target by up to ``tolerance * group_size``. All rows are
    counted per slice. If the counts show that a slice's last key is within tolerance, that key is
    used without shuffling the slice's rows; otherwise the slice is ranked exactly. Only
    ``group_cols``, ``order_cols`` and ``pick`` are returned.
    """
    sliced = _with_slice(df, [*group_cols, *order_cols], FINE_SLICES)
    targets = stage(
        _compute_slice_offsets(sliced, group_cols)
        .select(
            "*", posexplode(array(*get_ranks(col("group_size")))).alias("pick", "rank")
        )
        .where(_slice_contains_rank(col("rank")))
    )
    within_tolerance = col("_offset") + col("_rows") - col("rank") <= tolerance * col(
        "group_size"
    )
    approx_keys = (
        sliced.join(broadcast(targets.where(within_tolerance)), [*group_cols, "_slice"])
        .groupBy(*group_cols, "pick")
        .agg(F.max(struct(*order_cols)).alias("_last"))
        .select(*group_cols, "_last.*", "pick")
    )
    exact_targets = targets.where(~within_tolerance)
    if exact_targets.isEmpty():
        return approx_keys
    ranked = _rank_slices(
        sliced, exact_targets.drop("pick", "rank").distinct(), group_cols, order_cols
    )
    return approx_keys.unionByName(
        ranked.join(broadcast(exact_targets), [*group_cols, "rank"]).select(
            approx_keys.columns
        )
    )


def select_top_k(
    df: DataFrame, k: int, order_cols: Sequence[Column | str], *group_cols: str
) -> DataFrame:
    """Return the top ``k`` rows overall or per group, with their row number in ``position``.

    Spark keeps only ``k`` rows per group in each task before the shuffle.
    """
    candidates = df if group_cols else df.orderBy(*order_cols).limit(k)
    position = row_number().over(Window.partitionBy(*group_cols).orderBy(*order_cols))
    return candidates.withColumn("position", position).where(col("position") <= k)


def _rank_with_window(
    df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Rank rows with a plain window function. Use only for input known to be small."""
    group_window = Window.partitionBy(*group_cols)
    rank = row_number().over(group_window.orderBy(*order_cols)).cast("long")
    return df.withColumns({"rank": rank, "group_size": count("*").over(group_window)})


def _rank_slices(
    sliced: DataFrame,
    offsets: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
) -> DataFrame:
    """Rank the rows of the slices listed in ``offsets``."""
    local_rank = row_number().over(
        Window.partitionBy(*group_cols, "_slice").orderBy(*order_cols)
    )
    with_offsets = sliced.join(broadcast(offsets), [*group_cols, "_slice"])
    rank = (col("_offset") + local_rank).alias("rank")
    return with_offsets.select(*sliced.columns, rank, "group_size").drop("_slice")


def _slice_contains_rank(rank: Column) -> Column:
    return (rank - col("_offset")).between(1, col("_rows"))


def _with_slice(
    df: DataFrame, sort_cols: Sequence[str], min_slices: int = MIN_SLICES
) -> DataFrame:
    """Add ``_slice``, a range partition id that is non-decreasing in sort order.

    Uses a binary search with one projection per step to stay within Spark's code generation.
    """
    sliced = df.withColumns({"_key": struct(*sort_cols), "_slice": lit(0)})
    boundaries = _sample_slice_boundaries(sliced.select("_key"), min_slices)
    key_array_type = ArrayType(sliced.schema["_key"].dataType)
    stride = len(boundaries)
    while stride > 1:
        pivots = from_json(
            lit(f"[{','.join(boundaries[stride // 2 :: stride])}]"), key_array_type
        )
        upper_half = when(col("_key") >= get(pivots, "_slice"), 1).otherwise(0)
        sliced = sliced.withColumn("_slice", col("_slice") * 2 + upper_half)
        stride //= 2
    return sliced.drop("_key")


def _sample_slice_boundaries(keys: DataFrame, min_slices: int) -> list[str]:
    """Return sorted, evenly spaced boundary keys as JSON, or an empty list for empty input.

    The number of boundaries is a power of two. ``MAX_SLICES`` bounds the sample size regardless
    of the row count.
    """
    n_rows = keys.count()
    n_slices = min(
        max(2 ** (n_rows // ROWS_PER_SLICE).bit_length(), min_slices), MAX_SLICES
    )
    sample = sample_approx_rows(keys, SAMPLE_ROWS_PER_SLICE * n_slices, n_rows)
    sorted_sample = sample.agg(sort_array(collect_list("_key")).alias("keys"))
    boundaries = transform(
        sequence(lit(0), lit(n_slices - 1)),
        lambda index: to_json(
            get("keys", (index / n_slices * size("keys")).cast("int"))
        ),
    )
    (row,) = sorted_sample.select(array_compact(boundaries)).collect()
    return row[0]


def _compute_slice_offsets(sliced: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute one offset per group and slice, at most the group count plus ``MAX_SLICES`` rows."""
    group_window = Window.partitionBy(*group_cols)
    slice_sizes = sliced.groupBy(*group_cols, "_slice").agg(count("*").alias("_rows"))
    return slice_sizes.withColumns(
        {
            "_offset": F.sum("_rows").over(group_window.orderBy("_slice"))
            - col("_rows"),
            "group_size": F.sum("_rows").over(group_window),
        }
    )
