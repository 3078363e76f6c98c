"""Read input tables from Parquet or CSV and cast them to their declared schemas."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spokewise.errors import InputError
from spokewise.sources.commits import has_commits
from spokewise.sources.files import Folder
from spokewise.sources.outputs import find_outputs
from spokewise.sources.schemas import TABLES
from spokewise.sources.stored import read_stored

CSV_SUFFIXES = (".csv", ".csv.gz", ".csv.bz2")
CSV_INPUT_OPTIONS = {
    "header": True,
    "escape": '"',
    "enforceSchema": False,
    "mode": "FAILFAST",
}
_SUFFIXES = (".parquet", *CSV_SUFFIXES, "")


def find_table(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    suffixes: Sequence[str] = _SUFFIXES,
) -> str | None:
    """Return the table's path in ``data_dir``, trying each suffix in order, or ``None``.

    ``data_dir`` may also be the output directory of a job that wrote a Parquet table of that name.
    """
    folder = Folder(spark, data_dir)
    for suffix in suffixes:
        if folder.exists(table_name + suffix):
            return folder.child(table_name + suffix)
    outputs = find_outputs(spark, data_dir) if ".parquet" in suffixes else None
    return (
        outputs.path(table_name) if outputs and table_name in outputs.datasets else None
    )


def locate_table(spark: SparkSession, data_dir: str, table_name: str) -> str:
    path = find_table(spark, data_dir, table_name)
    if path is None:
        raise InputError(f"{data_dir} holds no table '{table_name}' (.parquet or .csv)")
    return path


def read_table(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    required_cols: Iterable[str] = (),
) -> DataFrame:
    """Read one of the declared tables from ``data_dir``."""
    return read_path(
        spark, locate_table(spark, data_dir, table_name), table_name, required_cols
    )


def read_trips(
    spark: SparkSession, data_dir: str, required_cols: Iterable[str] = ()
) -> DataFrame:
    return read_table(spark, data_dir, "trips", required_cols)


def read_path(
    spark: SparkSession, path: str, table_name: str, required_cols: Iterable[str] = ()
) -> DataFrame:
    """Read a file, directory or stored table using the declared schema of ``table_name``.

    Columns are matched by name and undeclared ones pass through. The schema is not inferred,
    which avoids a second pass over CSV input. A value that cannot be cast fails the job; use the
    ingestion jobs for files whose invalid records need to be quarantined.
    """
    path = str(path).rstrip("/")
    if path.endswith(CSV_SUFFIXES):
        df = spark.read.options(**CSV_INPUT_OPTIONS).csv(path)
    elif not path.endswith(".parquet") and has_commits(spark, path):
        df = read_stored(spark, path)
    else:
        df = spark.read.parquet(path)
    require_columns(df.columns, required_cols, path)
    declared_schema = TABLES[table_name]
    casts = {
        name: _cast_to_declared_type(name, actual_type, declared_schema[name])
        for name, actual_type in df.dtypes
        if declared_schema.get(name, actual_type) != actual_type
    }
    return df.withColumns(casts) if casts else df


def get_row_position_columns(df: DataFrame) -> list[str]:
    """Return the ``file_name`` and ``row_index`` metadata columns, or ``[]`` if not Parquet."""
    files = df.inputFiles()
    is_parquet = files and all(file.endswith(".parquet") for file in files)
    return ["_metadata.file_name", "_metadata.row_index"] if is_parquet else []


def require_columns(
    actual_cols: Iterable[str], required_cols: Iterable[str], source: str
) -> None:
    actual_cols = set(actual_cols)
    missing_cols = [name for name in required_cols if name not in actual_cols]
    if missing_cols:
        raise InputError(f"{source} lacks the column(s) {', '.join(missing_cols)}")


def _cast_to_declared_type(name: str, actual_type: str, declared_type: str) -> Column:
    value = F.col(name)
    if actual_type != "string":
        return value.cast(declared_type)
    # Exports format integers as '1985.0' and long durations as '1,783.0'.
    strip_pattern = {"int": r"\.0\z", "bigint": r"\.0\z", "double": ","}.get(
        declared_type
    )
    candidates = (
        [value, F.regexp_replace(value, strip_pattern, "")]
        if strip_pattern
        else [value]
    )
    parsed = (candidate.try_cast(declared_type) for candidate in candidates)
    error_message = F.concat(F.lit(f"column {name}: not a {declared_type}: "), value)
    return F.when(value.isNotNull(), F.coalesce(*parsed, F.raise_error(error_message)))
