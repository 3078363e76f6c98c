"""File utilities that use the Hadoop FileSystem API to support any storage Spark can read."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def join_path(folder: str, *names: str) -> str:
    return "/".join([str(folder).rstrip("/"), *names])


class Folder:
    """A directory on a Hadoop-compatible file system. Names are resolved relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path)
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._path_class(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def child(self, *names: str) -> str:
        return join_path(self.path, *names)

    def address(self) -> str:
        """Return the fully qualified path, including the file system scheme."""
        return self._fs.makeQualified(self._locate("")).toString()

    def depth(self) -> int:
        """Return the number of components in the absolute path."""
        return self._fs.makeQualified(self._locate("")).depth()

    def exists(self, name: str = "") -> bool:
        return self._fs.exists(self._locate(name))

    def is_file(self, name: str = "") -> bool:
        return self._fs.isFile(self._locate(name))

    def names(self, pattern: str) -> list[str]:
        """List the names that match a glob pattern, in sorted order."""
        return [status.getPath().getName() for status in self._matches(pattern)]

    def last_name(self, pattern: str) -> str | None:
        matches = self._matches(pattern)
        return matches[len(matches) - 1].getPath().getName() if len(matches) else None

    def entries(self) -> list[str]:
        """List the names of all directory entries, including hidden ones."""
        statuses = self._fs.listStatus(self._locate("")) if self.exists() else ()
        return [status.getPath().getName() for status in statuses]

    def become(self, target: Folder) -> None:
        """Rename this directory to ``target``, or move each entry into an existing empty one."""
        for name in self.entries() if target.exists() else [""]:
            if not self._fs.rename(self._locate(name), target._locate(name)):
                raise OSError(f"cannot move {self.child(name)} to {target.path}")

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._locate(name))
        try:
            return bytes(stream.readAllBytes()).decode("utf-8")
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        self.create(name, text.encode("utf-8"))

    def create(self, name: str, content: bytes) -> None:
        """Create a file atomically. Never overwrites an existing file."""
        target_path = self._locate(name)
        temp_path = self._path_class(
            target_path.getParent(), f".draft-{uuid.uuid4().hex}"
        )
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(bytearray(content))
        finally:
            stream.close()
        if self._fs.exists(target_path) or not self._fs.rename(temp_path, target_path):
            raise FileExistsError(f"{self.child(name)} exists already")

    def _locate(self, name: str):
        return self._path_class(self.child(name) if name else self.path)

    def _matches(self, pattern: str):
        matches = self._fs.globStatus(self._locate(pattern))
        return [] if matches is None else matches


def compute_listing_digest(spark: SparkSession, paths: Sequence[str]) -> str:
    """Compute a digest of the path, size and modification time of every file under ``paths``."""
    files_df = spark.read.format("binaryFile").load(
        list(paths), recursiveFileLookup=True
    )
    return compute_rows_digest(files_df.select("path", "length", "modificationTime"))


def compute_rows_digest(df: DataFrame) -> str:
    """Compute an order-independent digest of all rows, including duplicates."""
    return combine_checksums(compute_checksums(df))


def compute_checksums(df: DataFrame, *group_cols: Column) -> DataFrame:
    """Compute ``row_count`` and ``checksum`` per group. Both are additive across groups."""
    row_hash = F.xxhash64(*(F.struct(F.isnull(name), name) for name in df.columns))
    checksum = F.sum(row_hash.cast("decimal(38,0)"))
    return df.groupBy(*group_cols).agg(
        F.count("*").alias("row_count"), checksum.alias("checksum")
    )


def combine_checksums(checksums_df: DataFrame) -> str:
    """Combine ``compute_checksums`` results into a digest matching ``compute_rows_digest``."""
    count, checksum = checksums_df.agg(F.sum("row_count"), F.sum("checksum")).first()
    return f"{count or 0}:{checksum}"
