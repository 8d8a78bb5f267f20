"""Run independent Spark actions concurrently, so small ones don't leave the cluster idle."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

MAX_THREADS = 8


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run `actions` in a thread pool and return their results in order.

    Exceptions are raised only after all actions have finished. Each action inherits the caller's
    job group, scheduler pool and scratch scope.
    """
    with ThreadPoolExecutor(MAX_THREADS) as pool:
        wrapped_actions = map(inheritable_thread_target(spark), actions)
        futures = [
            pool.submit(copy_context().run, action) for action in wrapped_actions
        ]
    return [future.result() for future in futures]
