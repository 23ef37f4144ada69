"""Run independent sequences of Spark jobs concurrently."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")


def map_concurrently(
    spark: SparkSession, func: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply `func` to a small number of items concurrently, using one thread per item.

    Threads inherit the caller's job group and tags. An iterative fit leaves the cluster idle
    between its many short jobs, so running several at once improves utilization.
    """
    items = list(items)
    with ThreadPoolExecutor(max(len(items), 1)) as pool:
        # Wrap each call separately, because each thread needs its own copy of the local properties.
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        return [future.result() for future in futures]
