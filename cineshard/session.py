"""Helpers for creating a Spark session, running concurrent actions and serializing task code."""

import sys
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

# These settings do not affect results, so the library also works with externally created sessions.
SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "2048",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

CONCURRENT_ACTIONS = 8


def start_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. ``master`` defaults to the launcher's setting."""
    builder = SparkSession.builder.appName("cineshard").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Call ``action`` on each item in a thread pool so that short stages share the cluster.

    The calls inherit the caller's job group and tags. All calls finish before the first failure
    is re-raised.
    """
    with ThreadPoolExecutor(CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
    return [future.result() for future in futures]


def register_pickle_by_value(module_name: str) -> None:
    """Pickle a module's functions by value so that they ship with the tasks that use them.

    This avoids having to install the package on executors.
    """
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
