"""Helpers for running independent Spark actions concurrently."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Key = TypeVar("Key")
Result = TypeVar("Result")


def run_concurrently(
    spark: SparkSession, actions: Mapping[Key, Callable[[], Result]]
) -> dict[Key, Result]:
    """Run ``actions`` concurrently, so that straggler tasks do not leave the cluster idle.

    Waits for all actions to finish before returning or raising the first failure.
    """
    if len(actions) <= 1:
        return {key: action() for key, action in actions.items()}
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = {
            key: pool.submit(
                copy_context().run, inheritable_thread_target(spark)(action)
            )
            for key, action in actions.items()
        }
    return {key: future.result() for key, future in futures.items()}


def run_concurrently_ordered(
    spark: SparkSession, *actions: Callable[[], Result]
) -> list[Result]:
    """Run ``actions`` with ``run_concurrently`` and return their results in argument order."""
    return list(run_concurrently(spark, dict(enumerate(actions))).values())
