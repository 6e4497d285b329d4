"""Helpers for running job steps concurrently and with retries."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from time import sleep
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

log = logging.getLogger(__name__)

K = TypeVar("K")
T = TypeVar("T")


def run_concurrently(
    spark: SparkSession, steps: Mapping[K, Callable[[], T]], workers: int | None = None
) -> dict[K, T]:
    """Run independent Spark actions concurrently, so one job's straggler tasks overlap with other jobs.

    The first failure is raised after all steps have finished. With one worker, the steps run
    sequentially and stop at the first failure.
    """
    if workers == 1 or len(steps) < 2:
        return {name: step() for name, step in steps.items()}
    with ThreadPoolExecutor(workers or len(steps)) as pool:
        futures = {
            name: pool.submit(inheritable_thread_target(spark)(step))
            for name, step in steps.items()
        }
    return {name: future.result() for name, future in futures.items()}


def with_retry(
    name: str, step: Callable[[], T], retries: int, delay_seconds: float
) -> T:
    """Run ``step``, retrying up to ``retries`` times with a fixed delay. Raises if the last attempt fails."""
    for _ in range(retries):
        try:
            return step()
        except Exception as error:
            # Log only the exception type: storage error messages can contain signed URLs.
            log.warning(
                "%s failed with %s; retrying in %s s",
                name,
                type(error).__name__,
                delay_seconds,
            )
            sleep(delay_seconds)
    return step()
