"""Concurrent execution of independent Spark jobs."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


def run_concurrently(
    spark: SparkSession, job: Callable, items: Iterable, max_workers: int = 4
) -> list:
    """Run ``[job(item) for item in items]`` in a thread pool so that small stages don't leave the cluster idle.

    Jobs inherit the caller's job group and tags. If a job fails, its exception is raised after the others finish.
    """
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
        return [future.result() for future in futures]
