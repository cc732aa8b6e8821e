"""Spark session setup tuned for these jobs. The tuning does not affect results."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

TUNING_CONFIG = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    # Split skewed join partitions even if that requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # IDs are long random strings, so a hash join is faster than sort-merge when AQE finds small partitions.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # A single run compiles more stages than fit in the default 100-entry codegen cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every expression slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. If ``master`` is omitted, it is left to ``spark-submit``."""
    builder = SparkSession.builder.appName("orderloom").config(
        map={**TUNING_CONFIG, **(overrides or {})}
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()
