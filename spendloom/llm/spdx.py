"""Parse SPDX licence tags using Spark column expressions."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_distinct,
    array_join,
    array_sort,
    coalesce,
    format_string,
    lit,
    lower,
    map_from_arrays,
    regexp_extract_all,
    regexp_replace,
    size,
    transform,
    when,
)

from spendloom.functions.columns import ColumnOrName
from spendloom.llm.license_templates import UNRECOGNISED

TAG = "SPDX-License-Identifier"

# A tag must start its line, ignoring comment markers. The expression ends at any possible comment terminator.
_TAG_LINE = rf"(?im)^[^\w\n]*+{TAG}:([\w.+:() \t-]*+)"
_TOKEN = r"[()]|\w(?:[\w.:-]*\w)?\+?"
_SYMBOLS = {"and": "&", "or": "&", "with": "+", "(": "(", ")": ")"}

# Grammar over _SYMBOLS, with "x" for an identifier: operands joined by AND/OR, each with an optional WITH exception.
_OPERAND = r"\(*+x(?:\+x)?+\)*+"
_WELL_FORMED = rf"^{_OPERAND}(?:&{_OPERAND})*+$"


def extract_spdx_expression(text: ColumnOrName, known_ids: Iterable[str]) -> Column:
    """Return the normalised licence expression from a text's SPDX tags, or null if it has none.

    Whitespace is collapsed, operators are uppercased, and identifiers in ``known_ids`` get their canonical case.
    Other identifiers are left unchanged. Distinct tags all apply, so they are sorted and joined with ``AND``.
    If any tag is empty or malformed, the result is ``NOASSERTION``.
    """
    canonical_names = _map_literal(
        {name.lower(): name for name in (*known_ids, "AND", "OR", "WITH")}
    )

    def normalise_expression(expression: Column) -> Column:
        tokens = regexp_extract_all(expression, lit(_TOKEN), 0)
        normalised = array_join(
            transform(
                tokens, lambda token: coalesce(canonical_names[lower(token)], token)
            ),
            " ",
        )
        return when(
            _is_well_formed(tokens), regexp_replace(normalised, r"(?<=\() | (?=\))", "")
        ).otherwise("")

    def combine_expressions(expressions: Column) -> Column:
        def parenthesise_if_needed(expr: Column) -> Column:
            return when(
                expr.contains(" OR ") & (size(expressions) > 1),
                format_string("(%s)", expr),
            ).otherwise(expr)

        conjunction = array_join(
            transform(expressions, parenthesise_if_needed), " AND "
        )
        return when(array_contains(expressions, ""), UNRECOGNISED).when(
            size(expressions) > 0, conjunction
        )

    tags = transform(
        array_distinct(regexp_extract_all(text, lit(_TAG_LINE), 1)),
        normalise_expression,
    )
    # Wrap the tags in a one-element array so they are evaluated once, no matter how often they are referenced.
    return transform(array(array_sort(array_distinct(tags))), combine_expressions)[0]


def _is_well_formed(tokens: Column) -> Column:
    def update_depth(depth: Column, token: Column) -> Column:
        return (
            when(token == "(", depth + 1)
            .when(token != ")", depth)
            .when(depth > 0, depth - 1)
        )

    symbols = transform(
        tokens, lambda token: coalesce(_map_literal(_SYMBOLS)[lower(token)], lit("x"))
    )
    return array_join(symbols, "").rlike(_WELL_FORMED) & (
        aggregate(tokens, lit(0), update_depth) == 0
    )


def _map_literal(values: dict[str, str]) -> Column:
    return map_from_arrays(lit(list(values)), lit(list(values.values())))
