"""Atomic publishing of job outputs: a rerun replaces either all of them or none."""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.types import StructType

from spokewise.errors import InputError
from spokewise.functions import quoted
from spokewise.scaling.checkpoints import get_checkpoint_dir
from spokewise.scaling.small import collect_bounded, create_local_df
from spokewise.session import CSV_FILE_ROWS, run_concurrently
from spokewise.sources.commits import CommitLog
from spokewise.sources.files import Folder, join_path

SUMMARY_ROWS = 100_000
# Standard CSV for interoperability: doubled quotes, untrimmed values, full-precision timestamps.
CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "lineSep": "\n",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}
# A null sentinel that matches no value makes empty fields read as null and "" as an empty string.
_CSV_READ_OPTIONS = {"multiLine": True, "nullValue": "\x00null\x00"}


class Outputs:
    """The named datasets and files produced by a single job run."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        datasets: dict[str, dict] | None = None,
        details: dict[str, Any] | None = None,
    ):
        self.spark = spark
        self.folder = Folder(spark, path)
        self.datasets = datasets or {}
        self.details = details or {}

    def path(self, name: str) -> str:
        return self.folder.child(self.datasets.get(name, {}).get("path", name))

    def write_csv(
        self, name: str, df: DataFrame, rows_per_file: int | None = None
    ) -> None:
        """Write CSV files of at most ``rows_per_file`` records, each with a header.

        Fields may contain line breaks, so the files are not splittable. Limiting file size lets
        a large table be read in parallel, regardless of how many tasks wrote it.
        """
        rows_per_file = rows_per_file or CSV_FILE_ROWS.of(self.spark)
        df.write.options(**CSV_OPTIONS, maxRecordsPerFile=rows_per_file).csv(
            self.path(name)
        )
        self._register(name, "csv", df)

    def write_summary(self, name: str, df: DataFrame) -> list[Row]:
        """Write a small DataFrame as a single CSV file and return its rows for reporting."""
        rows = collect_bounded(df, SUMMARY_ROWS, f"rows in {name}")
        self.write_csv(
            name, create_local_df(self.spark, rows, df.schema).coalesce(1), SUMMARY_ROWS
        )
        return rows

    def write_summaries(self, **summaries: DataFrame) -> dict[str, list[Row]]:
        """Run ``write_summary`` concurrently for each named DataFrame."""
        writes = (
            partial(self.write_summary, name, df) for name, df in summaries.items()
        )
        return dict(zip(summaries, run_concurrently(self.spark, *writes), strict=True))

    def write_parquet(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> None:
        df.write.partitionBy(*partition_by).parquet(self.path(name))
        self._register(name, "parquet", df)

    def write_parquet_sets(
        self,
        df: DataFrame,
        partition_by: Sequence[str],
        **columns_by_dataset: Sequence[str],
    ) -> None:
        """Write multiple datasets in one pass, routing each row by its ``dataset`` column."""
        shared_dir = "-and-".join(columns_by_dataset)
        df.write.partitionBy("dataset", *partition_by).parquet(self.path(shared_dir))
        for name, columns in columns_by_dataset.items():
            self._register(name, "parquet", df.select(*columns))
            self.datasets[name]["path"] = path = f"{shared_dir}/dataset={name}"
            # Ensure the directory exists even if the dataset is empty.
            self.folder.create_text(f"{path}/_SUCCESS", "")

    def write_text(self, name: str, text: str) -> None:
        self.folder.create_text(name, text)

    def read(self, name: str) -> DataFrame:
        """Read a dataset using the schema it was written with."""
        dataset = self.datasets[name]
        schema = StructType.fromJson(dataset["schema"])
        reader = self.spark.read.schema(schema).format(dataset["format"])
        if dataset["format"] == "csv":
            return reader.options(**CSV_OPTIONS, **_CSV_READ_OPTIONS).load(
                self.path(name)
            )
        return reader.load(self.path(name)).select(*map(quoted, schema.names))

    def read_text(self, name: str) -> str:
        return self.folder.read_text(name)

    def _register(self, name: str, file_format: str, df: DataFrame) -> None:
        self.datasets[name] = {"format": file_format, "schema": df.schema.jsonValue()}


def resolve_output_dir(
    spark: SparkSession, output_dir: str | None, job_name: str
) -> str:
    """Return ``output_dir`` if given, otherwise a unique path under the checkpoint directory."""
    if output_dir is not None:
        return str(output_dir)
    return join_path(get_checkpoint_dir(spark), f"{job_name}-{uuid.uuid4().hex[:12]}")


@contextmanager
def publishing(
    spark: SparkSession, output_dir: str, **details: Any
) -> Iterator[Outputs]:
    """Yield an ``Outputs`` to write to, and commit it if the block exits without an error."""
    commit_log = CommitLog(spark, output_dir)
    name = commit_log.new_data_folder()
    outputs = Outputs(spark, commit_log.folder.child(name), details=details)
    yield outputs
    commit_log.commit(
        {"folder": name, "datasets": outputs.datasets, "details": outputs.details},
        {name},
    )


def find_outputs(spark: SparkSession, output_dir: str) -> Outputs | None:
    """Return the outputs of the latest committed run, or ``None`` if there is none."""
    commit_log = CommitLog(spark, output_dir)
    if "folder" not in commit_log.latest:
        return None
    entry = commit_log.latest
    return Outputs(
        spark,
        commit_log.folder.child(entry["folder"]),
        entry["datasets"],
        entry["details"],
    )


def get_current_outputs(spark: SparkSession, output_dir: str) -> Outputs:
    outputs = find_outputs(spark, output_dir)
    if outputs is None:
        raise InputError(f"no run has finished in {output_dir}")
    return outputs
