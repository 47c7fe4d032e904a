"""Run Spark actions concurrently, so one job's straggler tasks do not leave cores idle."""

from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")


@contextmanager
def side_by_side(spark: SparkSession) -> Iterator[Callable[..., Future]]:
    """Yield a function that submits `action(*args)` to a thread pool; wait for all actions on exit.

    An action may safely wait for the result of any action submitted before it.
    """
    with ThreadPoolExecutor() as pool:
        yield lambda action, *args: pool.submit(
            inheritable_thread_target(spark)(action), *args
        )


def run_in_parallel(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run `action` on each item concurrently. Errors are raised only after all actions finish."""
    with side_by_side(spark) as submit:
        futures = [submit(action, item) for item in items]
        return [future.result() for future in futures]
