"""Spark session setup, tuned defaults and library-specific settings."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Sketches are a few KB each, so a task can hold many before using sort-based aggregation.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "4096",
    # Jobs share many transformations, so a larger cache avoids recompiling generated code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # No job ships custom classes, so compilation can skip remote class lookups.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.checkpoint.compress": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


@dataclass(frozen=True)
class SizeLimit:
    """A session-level threshold that selects an execution strategy without affecting results."""

    name: str
    default: int

    def of(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.name, str(self.default)))


# Lookup tables above this row count use a shuffle join instead of a broadcast join.
BROADCAST_ROWS = SizeLimit("spark.spokewise.broadcastRows", 200_000)
# Groups above this row count are split across tasks for sorting and exact quantiles.
SLICE_ROWS = SizeLimit("spark.spokewise.sliceRows", 50_000)
# Approximate maximum rows per task when sorting whole groups, regardless of table size.
TASK_ROWS = SizeLimit("spark.spokewise.taskRows", 250_000)
# Maximum records per CSV output file.
CSV_FILE_ROWS = SizeLimit("spark.spokewise.csvFileRows", 50_000)
# Above this file count, headers are read on executors instead of the driver.
LOCAL_FILES = SizeLimit("spark.spokewise.localFiles", 500)


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. If ``master`` is omitted, spark-submit determines it.

    Results do not depend on these settings or on the session time zone, so the library also
    works with a user-provided session.
    """
    builder = SparkSession.builder.appName("spokewise")
    if master:
        builder = builder.master(master)
    return builder.config(map={**DEFAULT_SETTINGS, **(settings or {})}).getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent actions concurrently so that small jobs do not leave the cluster idle."""
    with ThreadPoolExecutor(max_workers=len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
