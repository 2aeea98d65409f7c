"""Execution tuning that depends on data size: broadcast hints, repartitioning and concurrent jobs."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MAX_BROADCAST_BYTES = 32 * 2**20
MAX_CONCURRENT_JOBS = 10

Item = TypeVar("Item")
Result = TypeVar("Result")


def broadcast_if_small(df: DataFrame, n_bytes: int | None = None) -> DataFrame:
    """Add a broadcast hint if the DataFrame is no larger than `MAX_BROADCAST_BYTES`.

    A larger DataFrame is shuffled, and adaptive query execution handles skewed join keys. Unless
    `n_bytes` is given, a job runs to measure the size, so `df` should be stored or materialized.
    """
    if n_bytes is None:
        n_bytes = (
            df.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0] or 0
        )
    return F.broadcast(df) if n_bytes <= MAX_BROADCAST_BYTES else df


def spread(df: DataFrame, key: str = "id") -> DataFrame:
    """Repartition a small but compute-intensive DataFrame so that it uses every core.

    Adaptive query execution sizes partitions by bytes, and would coalesce it into very few tasks.
    """
    spark = df.sparkSession
    n_partitions = max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    return df.repartition(n_partitions, key)


def run_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Submit one Spark job per item concurrently, so that their stages interleave."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        # Each job is wrapped separately to give it its own copy of the caller's job properties.
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
        try:
            return [future.result() for future in futures]
        finally:
            pool.shutdown(cancel_futures=True)
