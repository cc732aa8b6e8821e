"""Skew-aware joins that distribute a hot key, such as a trade account, across multiple tasks."""

import math
from collections.abc import Callable, Hashable, Mapping, Sequence
from types import MappingProxyType

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    explode,
    grouping,
    lit,
    map_from_arrays,
    pmod,
    sequence,
    spark_partition_id,
    when,
)

from orderloom.distributed.sizing import is_small, sample_approx_rows, will_be_broadcast

# Maps each hot key value to its number of salt buckets.
HotKeys = Mapping[Hashable, int]
NO_HOT_KEYS: HotKeys = MappingProxyType({})

# At most 1 / MIN_HOT_SHARE keys can be hot, which bounds the rows collected to the driver.
MIN_HOT_SHARE = 0.0001
SAMPLE_ROWS_PER_HOT_KEY = 200
SALTS_PER_PARTITION = 16


def find_hot_keys(df: DataFrame, key: str) -> HotKeys:
    """Find values of ``key``, including null, that would each fill half a shuffle partition.

    Salts are allocated in proportion to row share, so their total scales with the partition count
    rather than the key count. This scans one column, so pass a materialized table rather than the
    output of an expensive plan. The result is estimated from a sample; it affects only how a join
    is balanced, never the join's output.
    """
    return find_hot_keys_by_column(df, [key], df.count)[key]


def find_hot_keys_by_column(
    df: DataFrame, keys: Sequence[str], count_rows: Callable[[], int]
) -> dict[str, HotKeys]:
    """Find hot keys for several columns from a single sample; see :func:`find_hot_keys`."""
    if is_small(df):
        return dict.fromkeys(keys, NO_HOT_KEYS)
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    hot_share = max(0.5 / n_partitions, MIN_HOT_SHARE)
    n_rows = count_rows()
    n_sampled = min(n_rows, math.ceil(SAMPLE_ROWS_PER_HOT_KEY / hot_share))
    sample = sample_approx_rows(df.select(*keys), n_sampled, n_rows)
    counts = sample.groupingSets([[key] for key in keys], *keys).agg(
        array(*map(grouping, keys)).alias("_left_out"), F.count("*").alias("_count")
    )
    hot_counts = counts.where(col("_count") > max(hot_share * n_sampled, 1)).collect()
    salt_counts = {key: {} for key in keys}
    for *values, grouping_flags, count in sorted(
        hot_counts, key=lambda row: -row["_count"]
    ):
        index = grouping_flags.index(0)
        share = count / n_sampled
        salt_counts[keys[index]][values[index]] = math.ceil(
            SALTS_PER_PARTITION * n_partitions * share
        )
    return salt_counts


def salted_join(
    left: DataFrame,
    right: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    *,
    hot_left: HotKeys | None = None,
    hot_right: HotKeys = NO_HOT_KEYS,
    scatter_by: str | None = None,
) -> DataFrame:
    """Perform an inner or left equi-join, salting hot keys to distribute them across tasks.

    Rows with a hot key are split across salt buckets, and matching rows on the other side are
    replicated once per salt. Other rows are unaffected; without hot keys this is a plain join.
    Adaptive query execution cannot handle skew when either side is an aggregate, or when the skew
    is on the right side of a left join.

    Args:
        on: Join key columns. Hot keys are values of the first column.
        hot_left: Hot keys on the left side. Detected by scanning ``left`` by default, unless
            ``left`` is small or ``right`` will be broadcast.
        hot_right: Hot keys on the right side, each of which must exist in ``right``. Supported
            only for single-column joins.
        scatter_by: A left column that varies within a hot key, hashed to salt rows more evenly.
    """
    keys = [on] if isinstance(on, str) else list(on)
    if how not in ("inner", "left") or (hot_right and len(keys) > 1):
        raise ValueError(
            "spread_join takes inner or left joins, and hot_right on one column only"
        )
    if hot_left is None:
        skip_detection = is_small(left) or will_be_broadcast(right)
        hot_left = NO_HOT_KEYS if skip_detection else find_hot_keys(left, keys[0])
    hot_right_only = {
        value: n for value, n in hot_right.items() if value not in (None, *hot_left)
    }
    if not hot_left and not hot_right_only:
        return left.join(right, keys, how)

    key = col(keys[0])
    left_salts = _salt_count(key, hot_left)
    right_salts = _salt_count(key, hot_right_only)
    left_salts_with_nulls = when(key.isNull(), hot_left.get(None, 1)).otherwise(
        left_salts
    )
    salted_left = _add_salt(left, left_salts_with_nulls, right_salts, scatter_by)
    salted_right = _add_salt(right, right_salts, left_salts, None).withColumn(
        "_found", lit(True)
    )
    joined = salted_left.join(salted_right, [*keys, "_salt"], how)
    # A replicated left row matches on at least one salt, so drop its unmatched replicas.
    return joined.where(col("_found").isNotNull() | (right_salts == 1)).drop(
        "_salt", "_found"
    )


def prefilter_lookup(lookup: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Filter a large lookup table to a small batch's keys to avoid shuffling the full lookup.

    Return the lookup unchanged if it is already small or the batch is too large to broadcast.
    """
    if is_small(lookup) or not is_small(batch):
        return lookup
    return lookup.join(broadcast(batch.select(key).distinct()), key, "left_semi")


def _salt_count(key: Column, hot_keys: HotKeys) -> Column:
    """Return the number of salt buckets for a hot key, or 1 for nulls and all other keys."""
    counts = {value: n for value, n in hot_keys.items() if value is not None}
    if not counts:
        return lit(1)
    counts_by_key = map_from_arrays(lit(list(counts)), lit(list(counts.values())))
    return when(key.isin(*counts), counts_by_key[key]).otherwise(1)


def _add_salt(
    df: DataFrame, n_buckets: Column, n_replicas: Column, scatter_by: str | None
) -> DataFrame:
    """Hash each row to one of ``n_buckets`` salts, or replicate it across ``n_replicas`` salts."""
    # Hashing the input partition id spreads even identical rows. Unlike a random salt, it is
    # stable across task retries.
    hash_inputs = [spark_partition_id(), *([scatter_by] if scatter_by else [])]
    hashed_salt = array(pmod(F.hash(*hash_inputs), n_buckets))
    salts = when(n_replicas > 1, sequence(lit(0), n_replicas - 1)).otherwise(
        hashed_salt
    )
    return df.withColumn("_salt", explode(salts))
