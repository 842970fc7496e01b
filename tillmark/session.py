"""Session defaults and concurrent submission of independent Spark jobs.

Results never depend on these defaults: timestamps are handled as UTC and invalid casts fail in any session.
"""

import threading
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import cache
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_CONCURRENT_JOBS = 8

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Use a shuffled hash join when every build-side partition fits this threshold, to avoid sorting the sales.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64MB",
    # Above 2,000 partitions Spark averages shuffle block sizes, which hides skew from AQE.
    "spark.shuffle.accurateBlockSkewedFactor": "5.0",
    # The default timestamp encoding has no Parquet statistics, which prevents data skipping for watermark filters.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # One build generates more classes than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def session_builder(app_name: str = "tillmark") -> SparkSession.Builder:
    """Return a session builder with the recommended settings; the caller configures the master and resources."""
    return SparkSession.builder.appName(app_name).config(map=RECOMMENDED_SETTINGS)


@contextmanager
def prompt_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Temporarily make Spark delete shuffle files when each write finishes instead of at garbage collection.

    A job that materializes its steps sequentially then needs shuffle disk space for only one step at a time.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, previous_value)


def map_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run one Spark action per item concurrently, and return the results in input order.

    Overlapping jobs keeps the cluster busy while straggler tasks finish. Every action runs to
    completion before the first failure is raised.
    """
    items = list(items)
    if len(items) <= 1:
        return [action(item) for item in items]
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
    return [future.result() for future in futures]


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Result]
) -> list[Result]:
    """Run independent zero-argument actions using :func:`map_concurrently`."""
    return map_concurrently(spark, lambda action: action(), actions)


def once_per_item(function: Callable[[Item], Result]) -> Callable[[Item], Result]:
    """Memoize like ``functools.cache``, with a per-item lock so concurrent callers share one computation."""
    cached_function, locks = cache(function), {}

    def wrapper(item: Item) -> Result:
        with locks.setdefault(item, threading.Lock()):
            return cached_function(item)

    return wrapper
