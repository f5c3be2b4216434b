"""Null checks, sort orders and other helpers shared by all reports."""

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    coalesce,
    desc_nulls_last,
    greatest,
    inline,
    least,
    lit,
    struct,
)

ColumnOrName = Column | str


def column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return a Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with AND; true if there are none."""
    return reduce(operator.and_, conditions, lit(True))


def all_not_null(*col_names: str) -> Column:
    """Return true where all the columns are non-null. Unlike ``dropna``, this is pushed down to the Parquet scan."""
    return all_of(F.col(name).isNotNull() for name in col_names)


def or_zero(value: ColumnOrName) -> Column:
    """Replace null with 0."""
    return coalesce(value, lit(0))


def clamp(value: Column, lower_bound: float, upper_bound: float) -> Column:
    """Clamp a non-null value to the given bounds."""
    return least(greatest(value, lit(lower_bound)), lit(upper_bound))


def ascending(*cols: ColumnOrName) -> list[Column]:
    """Return ascending sort orders with nulls last, the convention for all reports."""
    return [asc_nulls_last(col) for col in cols]


def descending_order(value: ColumnOrName, *tie_breakers: ColumnOrName) -> list[Column]:
    """Return a sort order for ranking: the value descending, then the tie-breakers ascending, all with nulls last."""
    return [desc_nulls_last(value), *ascending(*tie_breakers)]


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def with_optimizer_barrier(df: DataFrame) -> DataFrame:
    """Pass rows unchanged through a single-element generator that acts as an optimizer barrier.

    Without it, Spark inlines an expensive expression into every filter on its result, and compiles a long chain
    of projections into one method that is too large for the JVM to optimize.
    """
    return df.select(inline(array(struct(*df.columns))))
