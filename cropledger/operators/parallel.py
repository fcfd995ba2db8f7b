"""Helpers that increase parallelism by repartitioning inputs and running actions concurrently."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

T = TypeVar("T")

# Compressed sizes: the minimum input that justifies a task, and the assumed size of a row group.
_MIN_TASK_BYTES = 2**18
_ROW_GROUP_BYTES = 2**24


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, which is based on file sizes for file-backed tables."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def repartition_if_needed(df: DataFrame, *partition_keys: str) -> DataFrame:
    """Repartition a table with too few row groups to use all cores for expensive per-row work.

    A table with enough files or bytes to be scanned by most cores is returned unchanged.
    """
    size_bytes = estimate_size_bytes(df)
    num_partitions = min(
        df.sparkSession.sparkContext.defaultParallelism, size_bytes // _MIN_TASK_BYTES
    )
    if num_partitions <= 2 * (
        size_bytes // _ROW_GROUP_BYTES
    ) or num_partitions <= 2 * len(df.inputFiles()):
        return df
    return df.repartition(num_partitions, *partition_keys)


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], T], max_workers: int | None = None
) -> list[T]:
    """Run independent Spark actions concurrently and return their results in input order."""
    with ThreadPoolExecutor(max_workers or len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
