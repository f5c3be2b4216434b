"""Check that every query with reference SQL matches the result of running that SQL in DuckDB."""

import importlib
import importlib.util

import pytest

from spendloom.queries.registry import Query, all_queries
from tests.builders import spark_settings
from tests.comparison import assert_matches_sql

ORDERED_QUERIES = {
    "cost_anomalies",
    "top_expensive_days",
    "latest_month_changes",
    "top_spending_teams",
    "top_critical_anomalies",
    "top_overprovisioned",
}
EMPTY_INPUT_ROW_COUNTS = {"spend_narrative_report": 5, "fit_calendar_factors": 19}


def get_reference_sql(query: Query) -> str | None:
    module_name = f"{query.__module__}_sql"
    if importlib.util.find_spec(module_name) is None:
        return None
    return getattr(importlib.import_module(module_name), query.__name__.upper(), None)


QUERIES = all_queries()
QUERIES_WITH_SQL = [name for name, query in QUERIES.items() if get_reference_sql(query)]


def assert_query_matches_sql(spark, name: str, data_dir: str) -> None:
    query = QUERIES[name]
    assert_matches_sql(
        query(spark, data_dir),
        data_dir,
        get_reference_sql(query),
        ordered=name in ORDERED_QUERIES,
    )


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_realistic_data(spark, small_dir, name):
    assert_query_matches_sql(spark, name, small_dir)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_edge_cases_with_large_table_code_paths_and_non_default_time_zone(
    spark, awkward_dir, as_if_huge, name
):
    with spark_settings(spark, {"spark.sql.session.timeZone": "Pacific/Chatham"}):
        assert_query_matches_sql(spark, name, awkward_dir)


@pytest.mark.parametrize("name", QUERIES)
def test_handles_empty_tables(spark, empty_dir, name):
    if name in QUERIES_WITH_SQL:
        assert_query_matches_sql(spark, name, empty_dir)
    else:
        assert len(
            QUERIES[name](spark, empty_dir).collect()
        ) == EMPTY_INPUT_ROW_COUNTS.get(name, 0)
