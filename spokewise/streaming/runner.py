"""Utilities for streaming a table's files and writing each micro-batch exactly once."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass

from pyspark.errors import StreamingQueryException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from spokewise.errors import InputError
from spokewise.scaling.checkpoints import materialize
from spokewise.sources.commits import has_commits
from spokewise.sources.files import Folder, join_path
from spokewise.sources.schemas import TABLES, to_ddl
from spokewise.sources.stored import StoredTable
from spokewise.sources.tables import (
    CSV_INPUT_OPTIONS,
    CSV_SUFFIXES,
    locate_table,
    read_path,
)

TABLE_FOLDER = "table"
PROGRESS_FOLDER = "_progress"
_SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
# Each state partition writes files in every micro-batch, and daily totals need few partitions.
_STATE_PARTITIONS = 4
# Parquet reader defaults for columns missing from a file. These never occur in real data.
_MISSING_COLUMN_SENTINELS = {
    "string": "'<no such column 5be0a1c2>'",
    "bigint": "-7305812946037158421L",
    "double": "-7.305812946037158E-301D",
    "timestamp_ntz": "TIMESTAMP_NTZ '1600-02-29 07:30:58.129460'",
}
_MISSING_COLUMN_MESSAGE = "an arriving file lacks the column"

MergeFunction = Callable[[StoredTable, DataFrame], tuple[DataFrame, Iterable[str]]]


@dataclass(frozen=True)
class TriggerConfig:
    """Micro-batch size and trigger interval for a streaming query.

    Without an ``interval`` (e.g. '1 minute'), the query processes all available files and stops.
    """

    files_per_batch: int = 10_000
    interval: str | None = None


def read_file_stream(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    pace: TriggerConfig,
    required_columns: Sequence[str],
) -> DataFrame:
    """Read a declared table as a file stream, validating its required columns.

    Spark would read a missing column as null. Instead, a table missing a required column is
    rejected up front, and a single file missing one fails the stream before its batch commits.
    """
    path = locate_table(spark, data_dir, table_name)
    if has_commits(spark, path) or not path.startswith(join_path(data_dir, table_name)):
        raise InputError(
            f"every run of its job replaces '{table_name}' in {data_dir}, "
            "but a stream needs a folder to which files are only added"
        )
    if (
        spark.read.format("binaryFile")
        .load(path, recursiveFileLookup=True)
        .inputFiles()
    ):
        read_path(spark, path, table_name, required_columns)
    schema = StructType.fromDDL(to_ddl(TABLES[table_name]))
    validated_columns = {}
    for name in required_columns:
        sentinel = schema[name].metadata["EXISTS_DEFAULT"] = _MISSING_COLUMN_SENTINELS[
            TABLES[table_name][name]
        ]
        error_expr = F.raise_error(F.lit(f"{_MISSING_COLUMN_MESSAGE} {name}"))
        validated_columns[name] = F.when(
            F.col(name) == F.expr(sentinel), error_expr
        ).otherwise(F.col(name))
    reader = spark.readStream.schema(schema).format("parquet")
    if path.endswith(CSV_SUFFIXES):
        reader = reader.format("csv").options(**CSV_INPUT_OPTIONS)
    if Folder(spark, path).is_file():
        # File streams require a directory or a glob, so pass a single file as a one-name glob.
        folder, _, name = path.rpartition("/")
        path = join_path(folder, f"{{{name}}}")
    # By default, Spark skips a new file whose mtime is over a week older than the latest file's.
    reader = reader.options(
        maxFilesPerTrigger=pace.files_per_batch, maxFileAge="36500d"
    )
    return reader.load(path).withColumns(validated_columns)


def append_streams(
    output_dir: str, pace: TriggerConfig, **streams: DataFrame
) -> list[DataFrame]:
    """Append each stream to a Parquet table of the same name and return the resulting tables."""
    with ExitStack() as stack:
        queries = []
        for name, stream_df in streams.items():
            path = join_path(output_dir, name)
            writer = stream_df.writeStream.format("parquet").option("path", path)
            queries.append(
                stack.enter_context(_managed_query(writer, output_dir, name, pace))
            )
        _await_queries(queries)
    return [
        stream_df.sparkSession.read.schema(stream_df.schema).parquet(
            join_path(output_dir, name)
        )
        for name, stream_df in streams.items()
    ]


def merge_batches(
    stream_df: DataFrame,
    output_dir: str,
    pace: TriggerConfig,
    summarise: Callable[[DataFrame], DataFrame],
    merge: MergeFunction,
    partition: Column,
    built_with: object,
    versions: tuple[str, str] | None = None,
) -> DataFrame:
    """Merge each micro-batch into a stored table and return the table's rows.

    ``summarise`` aggregates a batch to the table's schema. ``merge`` takes that result and returns
    the rows to write and the partitions they replace. The batch ID is committed with the rows,
    so a batch that Spark replays after a restart is skipped.
    """
    table = _open_table(
        summarise(stream_df), output_dir, partition, built_with, versions
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        expected_batch_id = table.progress.get("batch", -1) + 1
        if batch_id > expected_batch_id:
            raise InputError(
                f"the table in {output_dir} lacks earlier batches of its stream"
            )
        if batch_id == expected_batch_id:
            # Materialize the summary because merging into a non-empty table reads it repeatedly.
            summary_df = (
                materialize(summarise(batch_df))
                if table.partitions
                else summarise(batch_df)
            )
            table.commit(*merge(table, summary_df), batch=batch_id)

    with _managed_query(
        stream_df.writeStream.foreachBatch(process_batch),
        output_dir,
        TABLE_FOLDER,
        pace,
    ) as query:
        _await_queries([query])
    return table.read()


def make_partition_merge(combine: Callable[[DataFrame], DataFrame]) -> MergeFunction:
    """Build a merge function that combines batch totals with the affected partitions' totals."""

    def merge(
        table: StoredTable, totals_df: DataFrame
    ) -> tuple[DataFrame, Iterable[str]]:
        partitions = table.partitions_of(totals_df)
        return (
            combine(table.read(partitions).unionByName(totals_df))
            if partitions
            else totals_df
        ), partitions

    return merge


def overwrite_each_batch(
    totals_df: DataFrame,
    output_dir: str,
    pace: TriggerConfig,
    present: Callable[[DataFrame], DataFrame],
    built_with: object,
) -> DataFrame:
    """Overwrite a stored table on every micro-batch and return the table's rows.

    Intended for small streaming aggregates. ``present`` transforms the aggregate before each write.
    """
    spark = totals_df.sparkSession
    table = _open_table(present(totals_df), output_dir, F.lit("all"), built_with)
    writer = totals_df.writeStream.outputMode("complete").foreachBatch(
        lambda state_df, batch_id: table.commit(
            present(state_df), table.partitions, batch=batch_id
        )
    )
    with ExitStack() as stack:
        # A query copies the session config on start, so the setting can be restored immediately.
        with _temporary_conf(spark, _SHUFFLE_PARTITIONS, _STATE_PARTITIONS):
            query = stack.enter_context(
                _managed_query(writer, output_dir, TABLE_FOLDER, pace)
            )
        _await_queries([query])
    return table.read()


def _open_table(
    template_df: DataFrame,
    output_dir: str,
    partition: Column,
    built_with: object,
    versions: tuple[str, str] | None = None,
) -> StoredTable:
    spark = template_df.sparkSession
    path = join_path(output_dir, TABLE_FOLDER)
    table = StoredTable(
        spark, path, template_df.schema, partition, built_with, versions
    )
    if table.exists and not Folder(spark, output_dir).exists(PROGRESS_FOLDER):
        raise InputError(
            f"{output_dir} lacks its {PROGRESS_FOLDER}, so files would be read twice"
        )
    return table


@contextmanager
def _managed_query(
    writer: DataStreamWriter, output_dir: str, name: str, pace: TriggerConfig
) -> Iterator[StreamingQuery]:
    trigger = (
        {"processingTime": pace.interval} if pace.interval else {"availableNow": True}
    )
    checkpoint_path = join_path(output_dir, PROGRESS_FOLDER, name)
    query = (
        writer.trigger(**trigger).option("checkpointLocation", checkpoint_path).start()
    )
    try:
        yield query
    finally:
        query.stop()


def _await_queries(queries: list[StreamingQuery]) -> None:
    """Wait for all queries to terminate, raising as soon as one fails."""
    try:
        while queries:
            queries = [query for query in queries if not query.awaitTermination(1)]
    except StreamingQueryException as error:
        if missing_column_match := re.search(
            rf"USER_RAISED_EXCEPTION\] ({_MISSING_COLUMN_MESSAGE} \w+)", str(error)
        ):
            raise InputError(missing_column_match[1]) from error
        raise


@contextmanager
def _temporary_conf(spark: SparkSession, name: str, value: int) -> Iterator[None]:
    original_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, original_value)
