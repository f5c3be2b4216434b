"""Number and name formatting for reports.

``format_number`` rounds a double's exact binary value half to even, matching Python's formatting.
``format_string`` would round its shortest decimal representation half up.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    coalesce,
    concat,
    expr,
    format_number,
    lit,
    lower,
    reflect,
    trim,
    when,
)

from spendloom.functions.columns import ColumnOrName, column


def normalize_name(name: ColumnOrName) -> Column:
    """Trim a name, normalize it to Unicode NFC and lowercase it.

    Spark has no Unicode normalization function, so this calls the ICU library that it bundles for collations.
    """
    nfc_name = reflect(
        lit("com.ibm.icu.text.Normalizer"), lit("compose"), trim(name), lit(False)
    )
    return when(column(name).isNotNull(), lower(nfc_name))


def format_name(name: ColumnOrName, default: str = "None") -> Column:
    """Return the name, or ``default`` if it is null."""
    return coalesce(name, lit(default))


def format_dollars(amount: ColumnOrName) -> Column:
    """Format an amount as whole dollars with thousands separators, such as ``$12,345``; ``$nan`` if it is null."""
    return concat(lit("$"), coalesce(format_number(amount, 0), lit("nan")))


def format_decimal(value: ColumnOrName, decimals: int) -> Column:
    """Format a number to the given number of decimal places, without thousands separators."""
    pattern = "0." + "0" * decimals if decimals else "0"
    return call_function("format_number", column(value), lit(pattern))


def format_percent_change(percent: ColumnOrName) -> Column:
    """Format a percent change with one decimal place and a plus sign if it is positive."""
    return concat(
        when(column(percent) > 0, "+").otherwise(""),
        format_decimal(percent, 1),
        lit("%"),
    )


def format_count(count: ColumnOrName, noun: str) -> Column:
    """Format a count with a singular or plural noun, such as ``1 team`` or ``1,200 teams``."""
    return concat(
        format_number(count, 0),
        when(column(count) == 1, f" {noun}").otherwise(f" {noun}s"),
    )


def concat_lines(col_name: str, order_by: str) -> Column:
    """Aggregate: concatenate a column's non-null strings with newlines, sorted by the SQL expression ``order_by``."""
    return expr(rf"listagg({col_name}, '\n') WITHIN GROUP (ORDER BY {order_by})")
