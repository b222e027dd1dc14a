"""Materialize intermediate results so that they survive executor loss.

All results are written to the shared directory configured by ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import tempfile
import uuid
from typing import Any
from urllib.parse import urlparse

from pyspark.sql import DataFrame, Observation, SparkSession

from cargorisk.functions.expressions import aliased_columns
from cargorisk.session import is_local_mode

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def get_checkpoint_root(spark: SparkSession) -> str:
    """Set up and return the checkpoint directory. It must be configured except in local mode."""
    sc = spark.sparkContext
    active_dir = sc.getCheckpointDir()
    root = spark.conf.get(CHECKPOINT_SETTING, None) or active_dir
    if root is None:
        if not is_local_mode(spark):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors can reach"
            )
        root = tempfile.mkdtemp(prefix="cargorisk-")
    root = root.rstrip("/")
    if active_dir is None or urlparse(root).path not in active_dir:
        sc.setCheckpointDir(root)
    return root


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared checkpoint directory."""
    return f"{get_checkpoint_root(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` so downstream steps reuse a result unaffected by later writes."""
    get_checkpoint_root(rows.sparkSession)
    return rows.checkpoint()


def checkpoint_with_totals(
    rows: DataFrame, **metrics: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint ``rows`` and collect small SQL aggregates over them in a single job."""
    observation = Observation()
    return (
        checkpoint(rows.observe(observation, *aliased_columns(**metrics))),
        observation.get,
    )


def written(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` by writing them to Parquet and reading them back.

    Prefer this to ``checkpoint`` in loops: the Parquet table has accurate size statistics, whereas
    a checkpoint inherits an estimate that grows with every upstream join.
    """
    path = new_scratch_path(rows.sparkSession, "table")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
