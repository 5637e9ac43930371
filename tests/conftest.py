"""Shared fixtures for the Spark session, input directories and warehouse."""

import os
from collections.abc import Callable, Iterator
from functools import partial
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests import shop
from tillhouse.session import build_session
from tillhouse.sources import storage
from tillhouse.sources.tables import Warehouse


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.driver.memory": "4g",
        # The tests run many tiny plans, so compilation, plan descriptions, buffers and file I/O dominate the runtime.
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.sql.ui.explainMode": "simple",
        "spark.buffer.pageSize": "1m",
        "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
        # Results must not depend on the session time zone, so use one with a UTC offset and daylight saving time.
        "spark.sql.session.timeZone": "America/Los_Angeles",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> Path:
    """Return the root directory of the sf0.001, sf0.01 and sf0.1 sample datasets."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_dir) -> str:
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def unruly_dir(tmp_path_factory) -> str:
    return shop.write_inputs(
        tmp_path_factory.mktemp("unruly"), files=3, **shop.generate_dirty_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return shop.write_inputs(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def source(tmp_path_factory) -> Callable[..., str]:
    """Return a factory that writes the given tables to a new source directory, leaving all other inputs empty."""
    return lambda **tables: shop.write_inputs(
        tmp_path_factory.mktemp("source"), **tables
    )


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


def _inject_failure_once(monkeypatch, *parts: str, published: bool) -> None:
    original_create_marker = storage.create_marker

    def create_marker_with_failure(spark: SparkSession, path: str) -> None:
        should_fail = path.endswith(".published") and all(
            part in path for part in parts
        )
        if published or not should_fail:
            original_create_marker(spark, path)
        if should_fail:
            monkeypatch.setattr(storage, "create_marker", original_create_marker)
            raise InterruptedError("stopped by the test")

    monkeypatch.setattr(storage, "create_marker", create_marker_with_failure)


@pytest.fixture
def stop_before_publishing(monkeypatch) -> Callable[..., None]:
    """Inject a one-time failure just before publishing a directory whose path contains all the given substrings."""
    return partial(_inject_failure_once, monkeypatch, published=False)


@pytest.fixture
def stop_after_publishing(monkeypatch) -> Callable[..., None]:
    """Inject a one-time failure just after publishing a directory whose path contains all the given substrings."""
    return partial(_inject_failure_once, monkeypatch, published=True)


@pytest.fixture
def settings(spark) -> Iterator[Callable[[dict[str, str]], None]]:
    """Yield a function that overrides the Spark session config for the duration of the test."""
    original_conf = {}

    def override_conf(overrides: dict[str, str]) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield override_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)
