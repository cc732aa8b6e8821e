"""Concurrent execution of independent Spark jobs."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Key = TypeVar("Key")
Result = TypeVar("Result")


def run_concurrently(
    spark: SparkSession, job: Callable[[Key], Result], keys: Iterable[Key]
) -> dict[Key, Result]:
    """Run ``job`` for each key concurrently, so small jobs can use cores a large one leaves idle.

    Jobs inherit the caller's job group and scheduler pool. The first failure, in key order, is
    raised after all jobs have finished.
    """
    with ThreadPoolExecutor() as pool:
        futures = {
            key: pool.submit(inheritable_thread_target(spark)(job), key) for key in keys
        }
    return {key: future.result() for key, future in futures.items()}
