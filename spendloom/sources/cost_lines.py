"""Parsing of CSV lines into typed charges. Lines that do not match the cost schema are rejected with a reason."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    get,
    isnotnull,
    isnull,
    lit,
    raise_error,
    when,
)

from spendloom.functions import csv_fields
from spendloom.functions.columns import with_optimizer_barrier
from spendloom.functions.money import round_to_cents
from spendloom.schema import COST_COLUMNS
from spendloom.sources.export_files import (
    ExportFiles,
    parse_archived_headers,
    with_line_numbers,
    map_fields_by_header,
)


def _as_cost(text: Column) -> Column:
    cost = round_to_cents(csv_fields.as_double(text))
    return when(F.abs(cost) < float("inf"), cost)


# Parsers for the non-string columns. Each returns null for invalid input.
_FIELD_PARSERS: dict[str, Callable[[Column], Column]] = {
    "date": csv_fields.as_date,
    "cost": _as_cost,
    "utilization": csv_fields.as_rounded_int,
    "is_weekend": csv_fields.as_boolean,
    "month": csv_fields.as_rounded_int,
}


@contextmanager
def parse_files(files: ExportFiles) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Yield the accepted rows with their ``source``, and the rejected lines with their ``source`` and ``line_no``.

    Lines are parsed once, and only rejected lines are numbered. See :func:`select_accepted` and :func:`rejected`.
    """
    with files.parsed(_parse_lines) as parsed_df:
        yield select_accepted(parsed_df, "source"), with_line_numbers(
            rejected(parsed_df), parsed_df
        )


def parse_archive(archived_lines: DataFrame) -> DataFrame:
    """Parse archived lines (``file_id``, ``line_no``, ``line``) for :func:`select_accepted` and :func:`rejected`."""
    return _parse_lines(
        archived_lines.filter(col("line_no") > 1),
        parse_archived_headers(archived_lines),
    )


def _parse_lines(lines: DataFrame, file_headers: DataFrame) -> DataFrame:
    """Parse and validate each line. Headers and empty lines always fail validation.

    Columns are matched by exact name, extra columns are dropped, and nothing is trimmed or deduplicated.
    """
    mapped_df = map_fields_by_header(lines, file_headers, COST_COLUMNS)
    raw_df = mapped_df.withColumns(
        {name: get("values", index) for index, name in enumerate(COST_COLUMNS)}
    )
    typed_df = with_optimizer_barrier(raw_df.drop("values")).withColumns(
        {f"has_{name}": isnotnull(name) for name in _FIELD_PARSERS}
        | {name: parser(col(name)) for name, parser in _FIELD_PARSERS.items()}
    )
    invalid_column = coalesce(
        *(when(col(f"has_{name}") & isnull(name), name) for name in _FIELD_PARSERS)
    )
    reason = (
        when(isnotnull("lacking"), "missing_column")
        .when(col("malformed"), "malformed")
        .when(invalid_column.isNotNull(), "bad_value")
    )
    return with_optimizer_barrier(typed_df).select(
        *COST_COLUMNS,
        *(name for name in lines.columns if name != "line"),
        reason.alias("reason"),
        coalesce("lacking", when(~col("malformed"), invalid_column)).alias(
            "column_name"
        ),
        when(reason.isNotNull(), col("line")).alias("line"),
    )


def select_accepted(parsed_df: DataFrame, *metadata_columns: str) -> DataFrame:
    """Return the valid rows with the nine cost columns, followed by ``metadata_columns``."""
    return parsed_df.filter(isnull("reason")).select(*COST_COLUMNS, *metadata_columns)


def rejected(parsed_df: DataFrame) -> DataFrame:
    """Return the non-empty invalid lines with the first applicable ``reason`` and the offending ``column_name``.

    The reasons are ``missing_column``, ``malformed`` (invalid quoting or field count) and ``bad_value``.
    """
    return parsed_df.filter(isnotnull("reason") & (col("line") != "")).drop(
        *COST_COLUMNS
    )


def normalize_costs(df: DataFrame) -> DataFrame:
    """Convert a DataFrame containing the nine cost columns to the cost schema. Invalid values raise an error."""

    def parse_column(name: str) -> Column:
        text = col(name).cast("string")
        if name not in _FIELD_PARSERS:
            return text
        parse_error = raise_error(
            concat(lit(f"Column {name} cannot hold the value "), text)
        )
        return when(
            ~text.isin(*csv_fields.MISSING_MARKERS),
            coalesce(_FIELD_PARSERS[name](text), parse_error),
        )

    return df.select(*(parse_column(name).alias(name) for name in COST_COLUMNS))
