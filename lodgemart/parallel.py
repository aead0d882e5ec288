"""Run independent Spark actions concurrently so that small jobs can use idle cores."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from functools import cache, partial
from threading import Lock
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_CONCURRENT_ACTIONS = 12


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run actions concurrently and return their results. All finish before any error is raised."""
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def map_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> dict[Item, Result]:
    """Apply ``action`` to each item via :func:`run_concurrently` and return the results by item."""
    actions = {item: partial(action, item) for item in items}
    return dict(zip(actions, run_concurrently(spark, *actions.values())))


def memoize(action: Callable[[], Result]) -> Callable[[], Result]:
    """Return a thread-safe wrapper that runs ``action`` on first use and caches its result."""
    lock, cached_action = Lock(), cache(action)

    def wrapper() -> Result:
        with lock:
            return cached_action()

    return wrapper
