"""Reliable checkpoints for intermediate results that must survive executor loss."""

from __future__ import annotations

import posixpath
import tempfile
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the fully qualified checkpoint directory shared by all executors, setting it if needed.

    If none is configured, only local sessions fall back to a temporary directory.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
    current_dir = sc.getCheckpointDir()
    if configured_dir:
        if not (current_dir and _is_subdirectory(current_dir, configured_dir)):
            sc.setCheckpointDir(configured_dir)
    elif current_dir is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder on shared storage"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="spokewise-"))
    return sc.getCheckpointDir()


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint the DataFrame to shared storage and truncate its lineage."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def _is_subdirectory(uri: str, folder: str) -> bool:
    """Return whether a fully qualified URI is a child of ``folder``, given as a path or URI."""
    parent = posixpath.dirname(urlsplit(uri).path)
    return parent.endswith(posixpath.normpath(urlsplit(folder).path or "/"))
