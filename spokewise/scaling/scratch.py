"""Temporary tables stored in the shared checkpoint directory so they survive executor loss."""

from __future__ import annotations

import itertools
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from spokewise.functions import quoted
from spokewise.scaling.checkpoints import materialize, get_checkpoint_dir

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Temporarily configure Spark to delete each action's shuffle files as soon as it finishes.

    A job with many write steps then only needs enough shuffle disk space for its largest step.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, True)
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, previous_value)


def materialize_and_clean_shuffles(df: DataFrame) -> DataFrame:
    """Materialize the DataFrame and delete the shuffle files used to compute it."""
    with releasing_shuffles(df.sparkSession):
        return materialize(df)


class ScratchDirectory:
    """Context manager for a directory of temporary tables that is deleted on exit.

    Unlike checkpoints, the tables are compressed and support partial reads. Any result needed
    after the ``with`` block must be written or passed to ``materialize_and_clean_shuffles`` in it.
    """

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._path = f"{get_checkpoint_dir(spark)}/scratch-{uuid.uuid4().hex}"
        self._numbers = itertools.count()

    def __enter__(self) -> ScratchDirectory:
        return self

    def __exit__(self, *_) -> None:
        hadoop_path = getattr(self._spark._jvm, "org.apache.hadoop.fs.Path")(self._path)
        hadoop_path.getFileSystem(self._spark._jsc.hadoopConfiguration()).delete(
            hadoop_path, True
        )

    def table(self, df: DataFrame, *partition_by: str) -> DataFrame:
        """Write the DataFrame to a temporary Parquet table and read it back."""
        path = f"{self._path}/table-{next(self._numbers)}"
        with releasing_shuffles(self._spark):
            df.write.partitionBy(*partition_by).parquet(path, compression="zstd")
        table = self._spark.read.schema(df.schema).parquet(path)
        return table.select(*map(quoted, df.columns)) if partition_by else table
