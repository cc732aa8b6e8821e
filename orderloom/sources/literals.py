"""Build Spark literals and DataFrames from small Python collections."""

import json
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import from_json, inline, lit
from pyspark.sql.types import ArrayType, StructType


def array_literal(values: list, data_type: ArrayType | str) -> Column:
    """Build a nested array from one literal; ``F.lit`` would call the JVM once per element."""
    return from_json(lit(json.dumps(values)), data_type)


def create_literal_df(
    spark: SparkSession, rows: Iterable[Mapping], schema: str
) -> DataFrame:
    """Create a DataFrame with a known size and no Python workers, unlike ``createDataFrame``."""
    records = list(rows)
    values = array_literal(records, ArrayType(StructType.fromDDL(schema)))
    df = spark.range(1, numPartitions=1).select(inline(values))
    # An always-false filter marks the relation as empty, so the optimizer can eliminate its joins.
    return df if records else df.where(lit(False))
