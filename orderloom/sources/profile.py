"""Column-level data profiling for the raw exports."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    count,
    count_if,
    inline,
    isnull,
    length,
    lit,
    struct,
)

from orderloom.distributed.jobs import run_concurrently
from orderloom.functions.numbers import sum_or_zero
from orderloom.sources.exports import ExportFolder, list_batch_inputs


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count rows, nulls and (for strings) characters per column, scanning each table once."""
    return reduce(
        DataFrame.unionByName, (_profile_table(name, df) for name, df in tables.items())
    )


def _profile_table(table_name: str, df: DataFrame) -> DataFrame:
    null_long = lit(None).cast("long")
    column_stats = [
        struct(
            lit(table_name).alias("table_name"),
            lit(name).alias("column_name"),
            count("*").alias("n_rows"),
            count_if(isnull(name)).alias("n_null"),
            (sum_or_zero(length(name)) if data_type == "string" else null_long).alias(
                "n_chars"
            ),
        )
        for name, data_type in df.dtypes
    ]
    return df.agg(array(*column_stats).alias("columns")).select(inline("columns"))


def export_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each column of the batch job's exports. A missing required export is an error."""
    exports = ExportFolder(spark, data_dir, stage_csv=False)
    exports.check_required()
    return profile_columns(
        run_concurrently(spark, exports.get, list_batch_inputs(exports))
    )
