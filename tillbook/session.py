"""Spark session helpers and default configuration for this library's jobs."""

import threading
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    # Joins rely on adaptive query execution (AQE) to split skewed partitions.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # A shuffled hash join avoids sorting either side. AQE picks it only after measuring partitions.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Jobs run many small queries, so a larger codegen cache avoids recompilation.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column expression slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
_setting_lock = threading.RLock()


def build_session(
    app_name: str = "tillbook",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a Spark session. Under spark-submit, leave ``master`` unset."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**SETTINGS, **(settings or {})}
    )
    if master:
        builder = builder.master(master)
    spark = builder.getOrCreate()
    # Partition discovery would otherwise launch one tiny task per date partition.
    if spark.conf.get(_LISTING_PARALLELISM_KEY, None) is None:
        spark.conf.set(_LISTING_PARALLELISM_KEY, parallelism(spark))
    return spark


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in single-process local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def parallelism(spark: SparkSession) -> int:
    """Return a task count that keeps all cores busy, even on a cluster that is still scaling up."""
    cores = spark.sparkContext.defaultParallelism
    if is_local(spark):
        return cores
    return max(cores, int(spark.conf.get("spark.sql.shuffle.partitions")))


def run_concurrently(
    spark: SparkSession, jobs: Sequence[Callable[[], Any]]
) -> list[Any]:
    """Run independent Spark jobs concurrently and return their results in input order.

    Each job inherits the caller's job group and scratch scope. If a job fails, its exception is
    raised after all jobs have finished.
    """
    # Use one decorator per job; otherwise jobs would share and overwrite local properties.
    targets = [inheritable_thread_target(spark)(job) for job in jobs]
    with ThreadPoolExecutor(len(jobs)) as pool:
        futures = [pool.submit(copy_context().run, target) for target in targets]
    return [future.result() for future in futures]


@contextmanager
def session_setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Temporarily override a session setting, holding a lock to prevent races between threads."""
    with _setting_lock:
        previous_value = spark.conf.get(key)
        spark.conf.set(key, value)
        try:
            yield
        finally:
            spark.conf.set(key, previous_value)


@contextmanager
def few_listing_tasks(spark: SparkSession) -> Iterator[None]:
    """Temporarily cap file listing parallelism to avoid launching one task per directory."""
    num_tasks = min(parallelism(spark), int(spark.conf.get(_LISTING_PARALLELISM_KEY)))
    with session_setting(spark, _LISTING_PARALLELISM_KEY, str(num_tasks)):
        yield
