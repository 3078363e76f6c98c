"""A Parquet table that jobs update incrementally through appends and partition overwrites."""

from __future__ import annotations

from collections.abc import Iterable
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from spokewise.errors import InputError
from spokewise.functions import ColumnOrName
from spokewise.scaling.joins import broadcast_if_small
from spokewise.scaling.small import create_local_df
from spokewise.scaling.versions import get_top_row_per_key
from spokewise.sources.commits import CommitLog
from spokewise.sources.files import join_path

# A partition that spans this many data directories is compacted by the next commit.
MAX_FOLDERS = 32
_PARTITION, _LEDGER = "part", "ledger"


class StoredTable:
    """A partitioned table whose data and job progress are committed together atomically.

    ``partition`` computes each row's partition value, a short string of letters, digits and
    dashes such as its month. Each commit lists the directories of every partition, so
    overwriting some partitions does not read or write the others. ``built_with`` holds the
    parameters that the data depends on; a table cannot be resumed with different ones.

    ``versions`` names a key column and an increasing version column, enabling merge-on-read
    upserts: updates are appended, reads return the latest row per key, and compaction drops
    older versions. ``hide`` names a boolean column marking rows that are retained for the writer
    but hidden from readers.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        partition: Column,
        built_with: object = None,
        versions: tuple[str, str] | None = None,
        hide: str | None = None,
    ):
        self.spark = spark
        self.schema = schema
        self.partition = partition.cast("string")
        self._versions, self._hide = versions, hide
        self._log = CommitLog(spark, path)
        self._built_with = self._log.latest.get("built_with", repr(built_with))
        if built_with is not None and repr(built_with) != self._built_with:
            raise InputError(
                f"{path} was built with other parameters: {self._built_with}"
            )

    @property
    def exists(self) -> bool:
        return self._log.version > 0

    @property
    def progress(self) -> dict[str, Any]:
        """The job progress metadata from the latest commit."""
        return self._log.latest.get("progress", {})

    @property
    def partitions(self) -> dict[str, list[str]]:
        """A mapping from each partition value to its data directories."""
        return self._log.latest.get("partitions", {})

    def read(self, partitions: Iterable[str] | None = None) -> DataFrame:
        """Read the current rows of the given partitions (default: all), including hidden rows."""
        return self._latest(self._written(partitions))

    def read_keys(self, keys_df: DataFrame) -> DataFrame:
        """Read the current rows matching ``keys_df``, which should already be materialized."""
        matched_df = self._written(None).join(
            broadcast_if_small(keys_df), keys_df.columns, "left_semi"
        )
        return self._latest(matched_df)

    def visible(self) -> DataFrame:
        """Read the current rows, excluding hidden rows and the ``hide`` column."""
        return (
            self.read().filter(~F.col(self._hide)).drop(self._hide)
            if self._hide
            else self.read()
        )

    def ledger(self, schema: str) -> DataFrame:
        """Read the committed ledger: progress that grows with the input, e.g. a row per file."""
        folder = self._log.latest.get(_LEDGER)
        if not self.exists:
            return create_local_df(self.spark, [], schema)
        if folder is None:
            raise InputError(
                f"{self._log.folder.path} has no ledger, so it cannot be continued"
            )
        return self.spark.read.schema(schema).parquet(
            self._log.folder.child(folder, _LEDGER)
        )

    def partitions_of(self, rows: DataFrame) -> set[str]:
        """Return the existing partitions that ``rows`` map to."""
        if not self.partitions:
            return set()
        labels = rows.select(self.partition).distinct().collect()
        return {label for (label,) in labels if label in self.partitions}

    def commit(
        self,
        rows: DataFrame,
        replace_partitions: Iterable[str] = (),
        gather: bool = True,
        ledger: DataFrame | None = None,
        **progress: Any,
    ) -> None:
        """Atomically drop ``replace_partitions``, append ``rows`` and record ``progress``.

        ``gather`` rebalances the rows by partition to avoid small files, splitting skewed
        partitions across tasks. Disable it if the input is already roughly clustered by partition.
        """
        to_compact = {
            label
            for label, folders in self.partitions.items()
            if len(folders) >= MAX_FOLDERS
        }
        replace_partitions = set(replace_partitions)
        rows = rows.select(*self.schema.names)
        if to_compact - replace_partitions:
            rows = self._latest(
                rows.union(self._written(to_compact - replace_partitions))
            )
        rows = rows.withColumn(_PARTITION, self.partition)
        if gather:
            rows = rows.hint("rebalance", F.col(_PARTITION))
        folder = self._log.new_data_folder()
        rows.write.partitionBy(_PARTITION).parquet(self._log.folder.child(folder))
        ledger_folder = self._log.latest.get(_LEDGER)
        if ledger is not None:
            ledger.hint("rebalance").write.parquet(
                self._log.folder.child(folder, _LEDGER)
            )
            ledger_folder = folder

        retained_partitions = self.partitions.keys() - replace_partitions - to_compact
        partitions = {
            label: list(self.partitions[label]) for label in sorted(retained_partitions)
        }
        for name in self._log.folder.names(join_path(folder, f"{_PARTITION}=*")):
            partitions.setdefault(name.removeprefix(f"{_PARTITION}="), []).append(
                folder
            )
        self._log.commit(
            {
                "schema": self.schema.jsonValue(),
                "built_with": self._built_with,
                "reading": {"versions": self._versions, "hide": self._hide},
                "partitions": partitions,
                _LEDGER: ledger_folder,
                "progress": {**self.progress, **progress},
            },
            live_folders={ledger_folder}.union(*partitions.values()) - {None},
        )

    def _latest(self, rows: DataFrame) -> DataFrame:
        if not self._versions or all(
            len(folders) == 1 for folders in self.partitions.values()
        ):
            return rows
        key_col, version_col = self._versions
        return get_top_row_per_key(rows, [key_col], [version_col]).drop("copies")

    def _written(self, partitions: Iterable[str] | None) -> DataFrame:
        paths = [
            self._log.folder.child(folder, f"{_PARTITION}={label}")
            for label in (self.partitions if partitions is None else partitions)
            for folder in self.partitions.get(label, ())
        ]
        if not paths:
            return create_local_df(self.spark, [], self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths)


def read_stored(spark: SparkSession, path: str) -> DataFrame:
    """Read a stored table's visible rows by path, using the metadata in its latest commit."""
    entry = CommitLog(spark, path).latest
    if "schema" not in entry:
        raise InputError(f"{path} holds no stored table")
    schema = StructType.fromJson(entry["schema"])
    return StoredTable(
        spark, path, schema, F.lit(None), **entry.get("reading", {})
    ).visible()


def to_partition_label(text: ColumnOrName) -> Column:
    """Build a partition value from the sanitized suffix of ``text`` and a hash for uniqueness."""
    slug = F.regexp_replace(F.right(text, F.lit(40)), "[^A-Za-z0-9]+", "-")
    return F.concat_ws("-", slug, F.hex(F.xxhash64(text)))
