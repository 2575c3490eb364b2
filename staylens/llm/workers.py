"""Python workers for texts."""

from __future__ import annotations

import ctypes
import threading
from collections.abc import Callable

from pyspark.sql import SparkSession

from staylens.session import ship_package

#: Rows sent to a Python worker at once.  Whole texts are large: Spark's default of
#: 10,000 rows would take hundreds of MB for each worker.
BATCH_ROWS = 500
#: How long an idle Python worker keeps what its last task has left for the next one.
IDLE_SECONDS = 5.0

_waiting: list[threading.Timer] = []


def prepare_workers(spark: SparkSession) -> None:
    """Make this package importable in Python workers, and send them texts in small batches."""
    ship_package(spark)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(BATCH_ROWS))


def begin_task() -> None:
    """Keep what the last task of this worker has left."""
    while _waiting:
        _waiting.pop().cancel()


def return_memory() -> None:
    """Give freed memory back: Linux keeps it for the process unless asked for it."""
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim is not None:
        trim(0)


def end_task(give_up: Callable[[], None]) -> None:
    """Call ``give_up`` unless the worker begins another such task soon.

    Workers outlive their jobs: what they keep takes memory from whatever runs next.
    """
    def free() -> None:
        give_up()
        return_memory()

    begin_task()
    timer = threading.Timer(IDLE_SECONDS, free)
    timer.daemon = True
    timer.start()
    _waiting.append(timer)
