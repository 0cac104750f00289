"""Spark session defaults, parallelism settings and concurrent job execution."""

from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from typing import TypeVar

from pyspark import SparkConf, inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

DEFAULTS = {
    "spark.app.name": "tracklode",
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Compressed JSON is slow to parse for its size, so allow splits smaller than Spark's 4 MB default.
    "spark.sql.files.openCostInBytes": "1m",
    # Recording a call site for every column expression takes longer than planning most reports.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def get_session(overrides: dict[str, str] | None = None) -> SparkSession:
    """Return a session configured with the library's defaults and any `overrides`."""
    conf = SparkConf().setAll(list({**DEFAULTS, **(overrides or {})}.items()))
    return SparkSession.builder.config(conf=conf).getOrCreate()


@contextmanager
def minimum_tasks(spark: SparkSession, tasks: int) -> Iterator[None]:
    """Temporarily raise the minimum parallelism of the session's large scans and shuffles to `tasks`.

    Spark sizes partitions by compressed bytes, so one task can end up sorting or aggregating millions
    of narrow rows. Small inputs still get few tasks, and settings that are already higher are unchanged.
    """
    spark_defaults = {
        "spark.sql.files.minPartitionNum": spark.sparkContext.defaultParallelism,
        "spark.sql.adaptive.coalescePartitions.minPartitionNum": spark.sparkContext.defaultParallelism,
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": spark.conf.get(
            "spark.sql.shuffle.partitions"
        ),
    }
    original_conf = {key: spark.conf.get(key, None) for key in spark_defaults}
    keys_to_override = [
        key
        for key, default in spark_defaults.items()
        if int(original_conf[key] or default) < tasks
    ]
    try:
        for key in keys_to_override:
            spark.conf.set(key, tasks)
        yield
    finally:
        for key in keys_to_override:
            if original_conf[key] is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, original_conf[key])


def run_concurrently(spark: SparkSession, *steps: Callable[[], T]) -> list[T]:
    """Run independent steps concurrently, so that one step's straggler tasks do not leave the cluster idle.

    Waits for all steps to finish before raising the first failure.
    """
    with ThreadPoolExecutor(max_workers=max(len(steps), 1)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(step))
            for step in steps
        ]
    return [future.result() for future in futures]
