"""Parsing of raw CSV lines using the union of all files' columns, with inferred types."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, posexplode, when

from spendloom.functions import csv_fields
from spendloom.sources.export_files import (
    ExportFiles,
    with_line_numbers,
    map_fields_by_header,
)

HEADER_NAME = "header_name"


@contextmanager
def raw_records(files: ExportFiles) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Yield the well-formed records with inferred types, and the malformed lines.

    Each column's original header name is stored in its metadata under ``header_name``.
    """
    names = column_names(files)

    def parse_lines(lines: DataFrame, file_headers: DataFrame) -> DataFrame:
        maybe_invalid = col("malformed") | col("like_header") | (col("line") == "")
        return map_fields_by_header(lines, file_headers, names).withColumn(
            "line", when(maybe_invalid, col("line"))
        )

    with files.parsed(parse_lines) as parsed:
        # Number only the potentially invalid lines. This drops headers but keeps data rows identical to a header.
        numbered = with_line_numbers(parsed.filter(col("line") != ""), parsed)
        valid = (
            parsed.filter(isnull("line"))
            .select("values")
            .union(numbered.filter("NOT malformed").select("values"))
        )
        types = _infer_column_types(valid)
        columns = (
            col("values")[index]
            .cast(types.get(index, "string"))
            .alias(sanitized_name, metadata={HEADER_NAME: name})
            for index, (name, sanitized_name) in enumerate(
                zip(names, _sanitize_column_names(names))
            )
        )
        yield valid.select(*columns), numbered.filter("malformed").select(
            "source", "line_no", "line"
        )


def column_names(files: ExportFiles) -> list[str]:
    """Return the raw table's columns: all distinct header names, ordered by average position."""
    grouped = files.headers.select(
        posexplode("header").alias("position", "name")
    ).groupBy("name")
    return [
        name
        for name, _ in sorted(
            grouped.avg("position").collect(), key=lambda row: row[::-1]
        )
    ]


def _infer_column_types(df: DataFrame) -> dict[int, str]:
    """Infer the narrowest type for each position in ``values``. The expression does not grow with the column count."""
    exploded_df = df.select(posexplode("values").alias("position", "text"))
    return dict(
        exploded_df.groupBy("position")
        .agg(csv_fields.infer_narrowest_type(col("text")))
        .collect()
    )


def _sanitize_column_names(names: Sequence[str]) -> list[str]:
    """Append underscores to empty names and case-insensitive duplicates, which Spark cannot store."""
    seen, sanitized_names = {""}, []
    for name in names:
        while name.lower() in seen:
            name += "_"
        seen.add(name.lower())
        sanitized_names.append(name)
    return sanitized_names
