"""Strict CSV field parsing.

Spark's built-in CSV reader applies one header to all files, silently accepts unclosed quotes, trims
numbers and accepts partial dates. Loads that must reject such lines need these expressions instead.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    bit_or,
    concat,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    replace,
    rint,
    split,
    substr,
    when,
)

from spendloom.functions.columns import ColumnOrName, column

# Strings that represent a missing value in the exports.
MISSING_MARKERS = ("", "NA", "N/A", "NaN", "null")

_BARE_FIELD = r'[^",]++(?:"[^",]*+"[^",]*+)*+'
_FIELD = rf'(?:"(?:[^"]++|"")*+"|{_BARE_FIELD}|)'
_FIELD_CONTENT = r',("(?:[^"]++|"")*+|[^,]*+)'
_DOUBLED_QUOTE = r'(\n"|\G(?!\A))([^"\n]*+)""'
_LINE = rf"\A{_FIELD}(?:,{_FIELD})*+\z"
_INTEGER = r"\A[+-]?\d++\z"
_NUMBER = r"\A[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\z"
_DATE = r"\A(?!0000)\d{4}-\d{2}-\d{2}\z"


def split_fields(line: ColumnOrName) -> Column:
    """Split a CSV line into fields; null if a quote is unclosed. Balanced quotes in an unquoted field are literal.

    A higher-order function over the fields would disable codegen for the whole step. The fields are unescaped as a
    single string instead, in which each field follows a newline and quoted fields keep their opening quote.
    """
    line = column(line)
    raw_fields = regexp_extract_all(concat(lit(",,"), line), lit(_FIELD_CONTENT))
    unescaped = regexp_replace(array_join(raw_fields, "\n"), _DOUBLED_QUOTE, '$1$2"')
    unquoted = substr(replace(unescaped, lit('\n"'), lit("\n")), lit(2))
    return when(~line.contains('"'), split(line, ",")).when(
        line.rlike(_LINE), split(unquoted, "\n")
    )


def null_if_missing(field: Column) -> Column:
    """Replace missing-value markers with null."""
    return when(~field.isin(*MISSING_MARKERS), field)


def parse_header(line: ColumnOrName) -> Column:
    """Parse a header line into column names, stripping any byte order mark; null if it is empty or malformed."""
    header = regexp_replace(line, "\\A\ufeff+", "")
    return when(header != "", split_fields(header))


def infer_narrowest_type(values: Column) -> Column:
    """Aggregate: infer the first of ``bigint``, ``double``, ``boolean`` and ``string`` that fits all values.

    Nulls are compatible with any type, but an all-null column is inferred as ``string``.
    """
    bigint_bit = 1
    double_bit = 2
    boolean_bit = 4
    string_bit = 8
    type_mask = bit_or(
        when(
            values.rlike(_NUMBER),
            when(as_bigint(values).isNotNull(), bigint_bit).otherwise(double_bit),
        )
        .when(as_boolean(values).isNotNull(), boolean_bit)
        .when(values.isNotNull(), string_bit)
    )
    numeric_type = when(type_mask == bigint_bit, "bigint").when(
        type_mask <= bigint_bit + double_bit, "double"
    )
    return numeric_type.when(type_mask == boolean_bit, "boolean").otherwise("string")


def as_bigint(text: Column) -> Column:
    """Parse an optionally signed 64-bit integer; null if invalid or out of range."""
    return when(text.rlike(_INTEGER), text.try_cast("long"))


def as_double(text: Column) -> Column:
    """Parse a number in decimal or scientific notation; null if invalid."""
    return when(text.rlike(_NUMBER), text.try_cast("double"))


def as_rounded_int(text: Column) -> Column:
    """Parse a number as a 32-bit integer, rounding half to even; null if invalid or out of range."""
    return rint(as_double(text)).try_cast("int")


def as_boolean(text: Column) -> Column:
    """Parse ``true`` or ``false`` case-insensitively; null for any other value."""
    return when(
        (octet_length(text) <= 5) & lower(text).isin("true", "false"),
        text.try_cast("boolean"),
    )


def as_date(text: Column) -> Column:
    """Parse a ``yyyy-MM-dd`` date; null if malformed or not a valid calendar date."""
    return when(text.rlike(_DATE), text.try_cast("date"))
