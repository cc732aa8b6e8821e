"""Size checks for choosing between simple and scalable query plans."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, from_json, lit, to_json

SAMPLE_SEED = 7


def is_small(df: DataFrame) -> bool:
    """Whether all that ``table`` reads fits under ``spark.sql.autoBroadcastJoinThreshold``.

    What Spark would ship whole to every executor cannot overload one task. The check uses file
    sizes and runs no job. Inputs of unknown size are never small, and a threshold of -1 sends
    everything down the paths built for scale.
    """
    return _estimate_input_bytes(df) <= _get_sql_conf(df).autoBroadcastJoinThreshold()


def will_be_broadcast(df: DataFrame) -> bool:
    """Return whether Spark would broadcast ``df`` in a join, based on its own size estimate."""
    estimated_bytes = int(
        df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    )
    return estimated_bytes <= _get_sql_conf(df).autoBroadcastJoinThreshold()


def _get_sql_conf(df: DataFrame):
    return df.sparkSession._jsparkSession.sessionState().conf()


def _estimate_input_bytes(df: DataFrame) -> int:
    leaves = df._jdf.queryExecution().withCachedData().collectLeaves()
    return sum(int(leaves.apply(i).stats().sizeInBytes()) for i in range(leaves.size()))


def sample_approx_rows(df: DataFrame, sample_size: int, n_rows: int) -> DataFrame:
    """Return a uniform sample of about ``sample_size`` of the ``n_rows`` rows in ``df``."""
    return df if n_rows <= sample_size else df.sample(sample_size / n_rows, SAMPLE_SEED)


def collect_as_literal(df: DataFrame) -> Column:
    """Collect a DataFrame containing a single bounded-size array or struct as a literal column.

    Unlike a subquery, the value is computed once and is stable across later jobs and retries.
    """
    (field,) = df.schema
    (row,) = df.select(to_json(col(field.name))).collect()
    return from_json(lit(row[0]), field.dataType)
