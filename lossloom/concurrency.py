"""Run independent Spark actions concurrently.

Fitting a tree model or neural network runs a long sequence of small, dependent jobs.
Submitting several fits at once keeps the executors busy between those jobs.
"""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# Enough to run ten folds and the refit at the same time.
MAX_CONCURRENT = 11

# Heap needed to train the largest default forest, including its histograms in local mode.
_HEAP_PER_FIT = 600 << 20


def max_concurrent_fits(spark: SparkSession) -> int:
    """Return the number of concurrent fits that the driver heap can support."""
    heap_bytes = spark._jvm.java.lang.Runtime.getRuntime().maxMemory()
    return max(1, min(heap_bytes // _HEAP_PER_FIT, MAX_CONCURRENT))


def cache_bytes(spark: SparkSession) -> int:
    """Return the total storage memory of all executors, or the driver's if there are none."""
    sc = spark._jsc.sc()
    memory_status = spark._jvm.scala.jdk.javaapi.CollectionConverters.asJava(
        sc.getExecutorMemoryStatus()
    )
    bytes_by_address = {
        address: memory_status[address]._1() for address in memory_status
    }
    driver_bytes = bytes_by_address.pop(
        sc.env().blockManager().blockManagerId().hostPort()
    )
    return sum(bytes_by_address.values()) or driver_bytes


def map_concurrently[T, R](
    spark: SparkSession,
    action: Callable[[T], R],
    items: Iterable[T],
    max_workers: int = MAX_CONCURRENT,
) -> list[R]:
    """Apply ``action`` to each item in a thread pool and return the results in input order.

    The threads inherit the caller's job group and tags, so cancellation propagates to their jobs.
    On failure, tasks that have not started are cancelled.
    """
    pool = ThreadPoolExecutor(max_workers)
    try:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]
    finally:
        pool.shutdown(cancel_futures=True)


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run the actions in a thread pool and return the results in input order."""
    return map_concurrently(spark, lambda action: action(), actions)
