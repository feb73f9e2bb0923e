"""Memory of the Python workers, which Spark uses again from task to task."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import wraps

import pyarrow as pa
from pyspark.sql import SparkSession

BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def give_back() -> None:
    """Return freed memory to the machine; Arrow and the C library would keep it for later."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # glibc only
    if trim:
        trim(0)


def frugal(work: Callable[[Iterator], Iterator]) -> Callable[[Iterator], Iterator]:
    """``work`` on a task's batches, after which the worker keeps no memory that it does not use.

    Idle workers share the machine with the executor, whose next stage may
    need that memory, and with workers that do other work.
    """

    @wraps(work)
    def task(batches: Iterator) -> Iterator:
        yield from work(batches)
        give_back()

    return task


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Jobs that run within it hand whole texts to Python about 2 MB at a time, not 10,000 rows.

    The executor and the worker each hold a batch, the executor outside its
    heap.  A limit that the session already has stays as it is.
    """
    free = spark.conf.get(BATCH_BYTES, None) is None
    if free:
        spark.conf.set(BATCH_BYTES, "2m")
    try:
        yield
    finally:
        if free:
            spark.conf.unset(BATCH_BYTES)
