"""Join key audit for the order fact: duplicate keys inflate revenue, and unmatched keys drop it."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, count_if, inline, lit, struct, when

from orderloom.columns import ZIP_PREFIX
from orderloom.functions.numbers import sum_or_zero
from orderloom.functions.parsing import pad_zip
from orderloom.settings import DEFAULT_SETTINGS, Settings
from orderloom.sources.exports import ExportFolder

# (source, target) table pairs, where each source row should have a match in the target.
TABLE_RELATIONSHIPS = (
    ("shop_orders", "shop_customers"),
    ("shop_orders", "order_items"),
    ("shop_orders", "order_payments"),
    ("order_items", "shop_orders"),
    ("order_payments", "shop_orders"),
    ("shop_customers", "geolocation"),
)


def count_rows_by_key(
    tables: Mapping[str, DataFrame], keys: Mapping[str, Column | str]
) -> DataFrame:
    """Return one row per ``key``, with a row count column named after each table.

    Counting all tables in one aggregation gives the join cardinality without running the joins.
    """
    key_dfs = (
        tables[name].select(key, lit(index)).toDF("key", "side")
        for index, (name, key) in enumerate(keys.items())
    )
    counts = (
        count_if(col("side") == index).alias(name) for index, name in enumerate(keys)
    )
    return reduce(DataFrame.unionByName, key_dfs).groupBy("key").agg(*counts)


def audit_join_keys(
    exports: Mapping[str, DataFrame], settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count source rows with a null key or with zero, one or multiple matches.

    Returns one row per pair in ``TABLE_RELATIONSHIPS``.
    """
    shared_keys = [
        dict.fromkeys(("shop_orders", "shop_customers"), "customer_id"),
        dict.fromkeys(("shop_orders", "order_items", "order_payments"), "order_id"),
        {
            "shop_customers": pad_zip("customer_zip_code_prefix", settings.zip_width),
            "geolocation": pad_zip(ZIP_PREFIX, settings.zip_width),
        },
    ]
    audits = []
    for keys in shared_keys:
        stat_exprs = [
            _join_key_stats(*pair)
            for pair in TABLE_RELATIONSHIPS
            if keys.keys() >= set(pair)
        ]
        stats = count_rows_by_key(exports, keys).agg(array(*stat_exprs).alias("links"))
        audits.append(stats.select(inline("links")))
    return reduce(DataFrame.unionByName, audits)


def _join_key_stats(source: str, target: str) -> Column:
    match_count = when(col("key").isNotNull(), col(target))
    conditions = {
        "n_null_key": match_count.isNull(),
        "n_unmatched": match_count == 0,
        "n_single": match_count == 1,
        "n_multiple": match_count > 1,
    }
    return struct(
        lit(source).alias("source_table"),
        lit(target).alias("target_table"),
        sum_or_zero(source).alias("n_rows"),
        *(
            sum_or_zero(when(cond, col(source))).alias(name)
            for name, cond in conditions.items()
        ),
    )


def key_integrity_audit(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Audit the referential integrity of every join used to build the order fact table."""
    exports = ExportFolder(spark, data_dir, multiline_csv=settings.multiline_csv)
    return audit_join_keys(exports, settings)
