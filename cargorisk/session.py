"""Spark session configuration and concurrent execution of independent steps."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

from cargorisk.sources import filesystem

# These settings only affect performance and cleanup, not results.
SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Scoring fans out its input rows, so even small shuffle partitions justify their own task.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. ``master`` defaults to the one passed to ``spark-submit``."""
    builder = SparkSession.builder.appName("cargorisk").config(
        map={**SETTINGS, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    if is_local_mode(spark):
        # On a local disk, listing a year of date partitions on the driver is faster than a Spark job.
        spark.conf.set("spark.sql.sources.parallelPartitionDiscovery.threshold", "400")
        filesystem.disable_local_checksum_files(spark)
    return spark


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether all tasks run in the driver process, and so share its local filesystem."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps as parallel Spark jobs and return their results in order.

    A small write leaves most of a cluster idle, so loads run their writes concurrently. If a step
    fails, its exception is raised after all other steps have finished.
    """
    with ThreadPoolExecutor(max(len(steps), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]
