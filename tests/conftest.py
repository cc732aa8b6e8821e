"""Shared fixtures for the Spark session and export data directories."""

import os
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

import pytest
from pyspark.sql import SparkSession

from orderloom import build_session
from tests.marketplaces import build_small_shop_rows, generate_dirty_rows, write_exports

# Disable broadcast joins so that every job uses its large-scale code paths.
NO_BROADCAST_CONFIG = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
# Use non-ANSI casts and a time zone with daylight-saving gaps.
NON_DEFAULT_SESSION_CONFIG = {
    "spark.sql.ansi.enabled": "false",
    "spark.sql.session.timeZone": "America/Nuuk",
}


@contextmanager
def session_options(spark: SparkSession, options: Mapping[str, str]) -> Iterator[None]:
    """Temporarily set Spark SQL options, restoring the previous values on exit."""
    previous_options = {key: spark.conf.get(key, None) for key in options}
    for key, value in options.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_options.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    options = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", options)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def at_scale(spark) -> Iterator[None]:
    with session_options(spark, NO_BROADCAST_CONFIG):
        yield


@pytest.fixture(params=[{}, NO_BROADCAST_CONFIG], ids=["small", "at_scale"])
def either_scale(spark, request) -> Iterator[None]:
    with session_options(spark, request.param):
        yield


@pytest.fixture(
    params=[{}, NON_DEFAULT_SESSION_CONFIG], ids=["ansi_utc", "lenient_zoned"]
)
def either_session(spark, request) -> Iterator[None]:
    with session_options(spark, request.param):
        yield


@pytest.fixture(scope="session")
def small_shop() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_shop() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large_shop() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def corner_shop(tmp_path_factory) -> str:
    return write_exports(tmp_path_factory.mktemp("corner"), build_small_shop_rows())


@pytest.fixture(scope="session")
def unruly_shop(tmp_path_factory) -> str:
    return write_exports(
        tmp_path_factory.mktemp("unruly"), generate_dirty_rows(), parts=2
    )


@pytest.fixture(scope="session")
def empty_shop(tmp_path_factory) -> str:
    return write_exports(tmp_path_factory.mktemp("empty"), {})
