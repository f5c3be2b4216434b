"""Column expressions shared by the corpus operators, and helpers for adding result columns to a DataFrame."""

import string
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    lit,
    regexp_count,
    sha2,
    struct,
    substring,
    translate,
    unhex,
)

from spendloom.functions.columns import ColumnOrName, column

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
ROW_COLUMN = "row"

_PLACEHOLDER = "_no_columns"


def or_empty(text: ColumnOrName) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def ascii_lower(text: ColumnOrName) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def word_count(text: ColumnOrName) -> Column:
    """Count words delimited by ASCII whitespace."""
    return regexp_count(or_empty(text), lit(WORD_PATTERN)).cast("long")


def fingerprint(text: ColumnOrName) -> Column:
    """Return a 128-bit hash of the text. At 64 bits, collisions would cause false duplicates in a very large corpus."""
    return substring(unhex(sha2(or_empty(text), 256)), 1, 16)


def hash_fold(key: ColumnOrName, n_folds: int) -> Column:
    """Return the CRC-32 of the key's string form modulo ``n_folds``, reproducible in any tool. Nulls stay null."""
    return crc32(column(key).cast("string").cast("binary")) % n_folds


def quoted(name: str) -> Column:
    """Reference a column by its literal name, even if it contains dots or backticks."""
    return col(f"`{name.replace('`', '``')}`")


def columns_except(df: DataFrame, excluded: Iterable[str]) -> list[str]:
    """Return the column names not in ``excluded``, compared case-insensitively as Spark does."""
    excluded_lower = {name.lower() for name in excluded}
    return [name for name in df.columns if name.lower() not in excluded_lower]


def pack_columns(df: DataFrame, **working_cols: Column) -> DataFrame:
    """Nest the input columns in a ``row`` struct to avoid name collisions, and add the working columns."""
    return df.select(
        struct("*").alias(ROW_COLUMN),
        *(expr.alias(name) for name, expr in working_cols.items()),
    )


def drop_packed_column(packed_df: DataFrame, name: str) -> DataFrame:
    """Drop a column nested by :func:`pack_columns`. Structs cannot be empty, so add a placeholder if none remain."""
    fields = [
        col(ROW_COLUMN)[field].alias(field)
        for field in columns_except(packed_df.select(f"{ROW_COLUMN}.*"), [name])
    ]
    return packed_df.withColumn(
        ROW_COLUMN, struct(*fields or [lit(True).alias(_PLACEHOLDER)])
    )


def unpack_columns(packed_df: DataFrame, *result_cols: str) -> DataFrame:
    """Select the columns nested by :func:`pack_columns`, followed by ``result_cols``."""
    input_cols = columns_except(
        packed_df.select(f"{ROW_COLUMN}.*"), (*result_cols, _PLACEHOLDER)
    )
    return packed_df.select(
        *(col(ROW_COLUMN)[name].alias(name) for name in input_cols), *result_cols
    )
