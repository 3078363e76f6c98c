"""Definitions shared by all operators: document schema, word patterns and the row key.

A corpus is a DataFrame with an integer ``doc_id`` and a string ``text``. Either may be null or
duplicated, so operators identify rows by the composite ``KEY`` of id and text hash.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokewise.functions import ColumnOrName, alias_columns
from spokewise.sources.tables import require_columns

SPACES = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]+"
# Non-null composite key. Sorts by document id, with null ids last.
KEY = ["id", "version"]
_MAX_ID = 2**63 - 1


def doc_id() -> Column:
    return F.col("doc_id").cast("long")


def nulls_last(identifier: Column) -> Column:
    """Replace null ids with the maximum bigint so that they sort last."""
    return F.coalesce(identifier, F.lit(_MAX_ID))


def text_or_empty() -> Column:
    """Return the text column with nulls replaced by an empty string."""
    return F.coalesce(F.col("text"), F.lit(""))


def pack_documents(
    docs: DataFrame, *extra_key_cols: str, **columns: ColumnOrName
) -> DataFrame:
    """Select ``KEY``, a ``row`` struct of all input columns, and the given columns.

    Nesting the input columns prevents name collisions with an operator's columns, and column
    pruning still applies. Rows that differ in any of ``extra_key_cols`` get different keys.
    """
    require_columns(docs.columns, ["doc_id", "text", *extra_key_cols], "the corpus")
    key_cols = alias_columns(
        id=nulls_last(doc_id()),
        version=F.xxhash64(doc_id(), text_or_empty(), *extra_key_cols),
    )
    return docs.select(*key_cols, *alias_columns(row=F.struct("*"), **columns))


def unpack_documents(rows: DataFrame, **results: ColumnOrName) -> DataFrame:
    """Restore the input columns and add ``results``, overwriting columns with the same name."""
    temp_col = f"results_{uuid.uuid4().hex}"
    # Evaluate the results before unpacking so they cannot resolve to a same-named input column.
    unpacked_df = rows.select(
        "row", F.struct(*alias_columns(**results)).alias(temp_col)
    ).select("row.*", temp_col)
    return unpacked_df.withColumns(
        {name: F.col(temp_col)[name] for name in results}
    ).drop(temp_col)
