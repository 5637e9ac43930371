"""Spark session configuration and concurrent execution of independent job steps."""

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

K = TypeVar("K")
T = TypeVar("T")

STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every column expression makes wide plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A daily run generates several hundred classes, and streaming needs the same ones in every micro-batch.
    "spark.sql.codegen.cache.maxEntries": "2000",
}

# Cluster and ``spark-submit`` settings take precedence over these defaults.
QUERY_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "3",
    # Use a shuffled hash join when every partition on one side is within this size, to avoid sorting both sides.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Unlike the default INT96, this type has min/max statistics, so timestamp filters can skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session tuned for these jobs. Job results don't depend on this tuning."""
    builder = SparkSession.builder.appName("tillhouse").config(
        map={**STARTUP_SETTINGS, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    for name, value in QUERY_DEFAULTS.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)
    return spark


def run_concurrently(
    spark: SparkSession, steps: Mapping[K, Callable[[], T]]
) -> dict[K, T]:
    """Run independent Spark actions concurrently, so straggler tasks don't leave the cluster idle.

    Waits for all actions to finish, then returns their results by name or raises the first failure.
    """
    with ThreadPoolExecutor(max_workers=len(steps)) as pool:
        futures = {
            name: pool.submit(inheritable_thread_target(spark)(step))
            for name, step in steps.items()
        }
        return {name: future.result() for name, future in futures.items()}
