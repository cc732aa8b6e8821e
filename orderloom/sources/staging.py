"""Stage intermediate tables in the cluster's shared checkpoint folder.

A result used by several steps is materialized once as Parquet. Unlike a cache, it survives executor
loss, and Spark gets accurate size statistics and can prune columns on read.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cache
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from orderloom.sources.filesystem import make_temporary_folder, remove_folder

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_STAGED_PATHS: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def stage(df: DataFrame) -> DataFrame:
    """Eagerly materialize ``df`` as Parquet and return a DataFrame that reads the staged files."""
    spark = df.sparkSession
    path = get_temp_path(spark, "stage")
    df.write.parquet(path)
    staged_df = spark.read.schema(df.schema).parquet(path)
    _STAGED_PATHS[staged_df] = path
    return staged_df


def release(*dfs: DataFrame) -> None:
    """Delete the files backing DataFrames from :func:`stage`, which must not be read afterwards.

    Other DataFrames are ignored.
    """
    for df in dfs:
        if path := _STAGED_PATHS.pop(df, None):
            remove_folder(df.sparkSession, path)


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable cleanup of each query's shuffle files as soon as the query ends.

    A job that stages each step never reuses them, so its peak disk usage is that of its largest
    step rather than the sum of all steps.
    """
    if spark.conf.get(SHUFFLE_CLEANUP) == "true":
        yield
        return
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.unset(SHUFFLE_CLEANUP)


def resolve_output_path(spark: SparkSession, output_dir: str | None, name: str) -> str:
    """Return the path for ``name`` under ``output_dir``, defaulting to a new temporary folder."""
    return f"{output_dir or get_temp_path(spark, 'output')}/{name}"


def get_temp_path(spark: SparkSession, prefix: str, owner: str | None = None) -> str:
    """Return a temporary path that all executors can access until the application ends.

    The path is deterministic for a given ``owner``, and unique per call without one.
    """
    path_id = uuid.uuid5(uuid.NAMESPACE_URL, owner) if owner else uuid.uuid4()
    return f"{_get_run_folder(spark, get_shared_folder(spark))}/{prefix}-{path_id.hex}"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, falling back to its warehouse folder."""
    return (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
        or spark.conf.get("spark.sql.warehouse.dir")
    )


@cache
def _get_run_folder(spark: SparkSession, parent: str) -> str:
    folder = f"{parent.rstrip('/')}/orderloom-{uuid.uuid4().hex}"
    make_temporary_folder(spark, folder)
    return folder
