"""File skipping for reading the rows of a few groups without a full table scan.

Spark skips files that fail a filter on their path. Paths are hashed into 64 buckets, and an
aggregation records the buckets containing each group's rows in a single bitmask, regardless of
the file count. All files in a matching bucket are read, so no row can be missed.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokewise.functions import bitsets
from spokewise.scaling.measures import Measures


def file_measures(df: DataFrame) -> Measures:
    """Return the ``file_bits`` measure, a bitmask of the file buckets containing a group's rows."""
    return Measures(file_bits=(F.bit_or, _file_bit(df)))


def prune_files(df: DataFrame, groups: DataFrame) -> DataFrame:
    """Filter to the file buckets in the groups' ``file_bits``, giving a superset of their rows."""
    bucket_mask = groups.agg(F.bit_or("file_bits")).first()[0] or 0
    return df.filter(_file_bit(df).bitwiseAND(bucket_mask) != 0)


def _file_bit(df: DataFrame) -> Column:
    try:
        path = df.metadataColumn("_metadata")["file_path"]
    except AnalysisException:
        # Rows without file metadata, such as those from a union, all share one bucket.
        path = F.lit("")
    return bitsets.id_bit(F.xxhash64(path))
