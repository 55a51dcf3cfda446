"""Spark session configuration and helpers for tuning parallelism to data and cluster size."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

T = TypeVar("T")

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# These settings do not affect results; they only improve performance on large or skewed data.
RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session with the recommended settings, overridden by `settings`."""
    merged = {**RECOMMENDED_SETTINGS, **(settings or {})}
    return SparkSession.builder.appName("milkrun").config(map=merged).getOrCreate()


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently and return their results in input order.

    This lets small writes use the cores that large ones leave idle. If an action fails, the
    others still finish before the error is raised, so no writes are left in progress.
    """
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Clean up shuffle files after each action instead of waiting for garbage collection.

    Useful for a sequence of large steps that each write their result: only one step's shuffle
    files are on disk at a time.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, previous_value)


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Rebalance a scan that has fewer partitions than cores, before expensive per-row work.

    A table with enough partitions to use every core is returned unchanged, with no shuffle.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.hint("rebalance") if df.rdd.getNumPartitions() < cores else df


def estimate_partitions(df: DataFrame) -> int:
    """Estimate a partition count for a stored table when adaptive query execution cannot.

    Use the larger of the table's input partition count and the core count, capped at the
    session's shuffle partition count.
    """
    spark = df.sparkSession
    target_partitions = max(
        df.rdd.getNumPartitions(), spark.sparkContext.defaultParallelism
    )
    return min(target_partitions, int(spark.conf.get(SHUFFLE_PARTITIONS)))


def with_shuffle_partitions(spark: SparkSession, num_partitions: int) -> SparkSession:
    """Return a session with the same configuration and `num_partitions` shuffle partitions.

    `spark` itself is not modified.
    """
    if num_partitions == int(spark.conf.get(SHUFFLE_PARTITIONS)):
        return spark
    session = spark.newSession()
    for key, value in {**spark.conf.getAll, SHUFFLE_PARTITIONS: num_partitions}.items():
        if session.conf.isModifiable(key):
            session.conf.set(key, value)
    return session
