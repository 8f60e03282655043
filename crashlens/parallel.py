"""Run independent Spark actions concurrently so that stragglers don't leave the cluster idle."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

MAX_PARALLEL_ACTIONS = 6


@contextmanager
def started(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> Iterator[list[Future[T]]]:
    """Submit ``actions`` in the caller's job group. On exit, cancel any that haven't started."""
    pool = ThreadPoolExecutor(MAX_PARALLEL_ACTIONS)
    try:
        yield [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    finally:
        pool.shutdown(cancel_futures=True)


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run ``actions`` concurrently and return their results in input order."""
    with started(spark, actions) as futures:
        return [future.result() for future in futures]
