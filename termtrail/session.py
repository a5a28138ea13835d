"""SparkSession setup, tuning settings and concurrent execution of independent actions."""

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import Any, NamedTuple

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


class Setting(NamedTuple):
    """An integer setting read from the session config. Settings affect query plans but never results."""

    key: str
    default: int

    def of(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


# Rows per segment when splitting hot keys. A key is hot if it has enough rows to fill two segments.
SEGMENT_ROWS = Setting("spark.termtrail.segmentRows", 50_000)
# Maximum row count for keeping an intermediate table as a local relation instead of writing it to storage.
SMALL_TABLE_ROWS = Setting("spark.termtrail.smallTableRows", 10_000)
# Maximum measured size, in bytes, for broadcasting a stored table.
BROADCAST_BYTES = Setting("spark.termtrail.broadcastBytes", 16 << 20)
# Set to 1 to skip the test write when the ``file:`` scratch folder is mounted on every cluster node.
SHARED_MOUNT = Setting("spark.termtrail.sharedMount", 0)

_SESSION_CONFIG = {
    "spark.sql.session.timeZone": "UTC",
    # Each micro-batch runs many small jobs. A larger codegen cache avoids recompiling them in the next batch.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Recording the call site of every column expression takes longer than planning most of these jobs.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, config: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. If ``master`` is omitted, use the one set by ``spark-submit``."""
    builder = SparkSession.builder.appName("termtrail").config(
        map={**_SESSION_CONFIG, **(config or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in input order.

    Waits for all actions to finish before returning or raising.
    """
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]
