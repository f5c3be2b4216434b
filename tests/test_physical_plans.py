"""Check that the queries' physical plans scale to large tables."""

import re

import pytest
from pyspark.sql.functions import col

from spendloom import settings
from spendloom.operators import breakdowns, digest, narrative, summaries, views
from spendloom.plans import catalog
from spendloom.queries.registry import all_queries
from spendloom.sources.inputs import read_costs
from tests.builders import spark_settings

QUERIES = all_queries()


@pytest.fixture
def plan_of(spark, small_dir, capsys):
    def explain_query(name: str) -> str:
        with spark_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
            QUERIES[name](spark, small_dir).explain()
        return capsys.readouterr().out

    return explain_query


@pytest.mark.parametrize(
    "name",
    [
        "top_expensive_days",
        "top_spending_teams",
        "top_critical_anomalies",
        "top_overprovisioned",
    ],
)
def test_top_n_queries_avoid_global_sort(plan_of, name):
    plan = plan_of(name)
    assert "TakeOrderedAndProject" in plan and "rangepartitioning" not in plan


@pytest.mark.parametrize("name", ["spend_change_drivers", "top_resources_per_team"])
def test_top_n_per_group_applies_limit_before_shuffle(plan_of, name):
    assert re.search(r"WindowGroupLimit .*Partial", plan_of(name))


@pytest.mark.parametrize(
    "name",
    [
        "daily_cost_summary",
        "monthly_cost_trend",
        "rolling_spend",
        "trailing_anomalies",
        "missing_cost_days",
    ],
)
def test_charges_are_partially_aggregated_before_shuffle(plan_of, name):
    *downstream_stages, scan_stage = plan_of(name).split("Exchange ")
    assert len(downstream_stages) <= 2 and "partial_" in scan_stage


@pytest.mark.parametrize(
    "name", ["with_event_multiplier", "adjusted_anomalies", "robust_anomalies"]
)
def test_small_lookups_are_broadcast_without_shuffling_charges(plan_of, name):
    plan = plan_of(name)
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


@pytest.mark.parametrize(
    ("limit", "join"), [("1000", "ShuffledHashJoin"), ("10", "SortMergeJoin")]
)
def test_lookup_above_threshold_is_not_broadcast(spark, plan_of, limit, join):
    with spark_settings(spark, {settings.BROADCAST_BYTES: limit}):
        plan = plan_of("cost_anomalies")
    assert join in plan and "Broadcast" not in plan


@pytest.mark.parametrize(
    "name",
    ["with_event_multiplier", "planned_event_impact", "plan_vs_actual", "load_checks"],
)
def test_avoids_nested_loop_joins_cartesian_products_and_python_udfs(
    plan_of, any_size, name
):
    assert not re.search("NestedLoop|Cartesian|Python|Pandas", plan_of(name))


def test_unused_columns_are_pruned(plan_of):
    assert "ReadSchema: struct<cost:double,month:int>" in plan_of("monthly_total_spend")


@pytest.mark.parametrize(
    "name",
    [
        "month_end_forecast",
        "fit_base_rates",
        "rightsizing_savings",
        "plan_vs_actual",
        "commitment_savings",
        "post_close_adjustments",
    ],
)
def test_date_filter_is_pushed_down_as_literal(plan_of, name):
    assert re.search(r"PushedFilters: .*GreaterThanOrEqual\(date,20", plan_of(name))


@pytest.mark.parametrize("name", ["with_event_multiplier", "cost_anomalies"])
def test_downstream_filter_is_pushed_down_with_large_lookups(
    spark, small_dir, as_if_huge, capsys, name
):
    with spark_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        QUERIES[name](spark, small_dir).where(
            (col("team") == "atlas") & (col("date") == "2024-03-01")
        ).explain()
    assert re.search(
        r"PushedFilters: .*EqualTo\(team,atlas\), EqualTo\(date,2024-03-01\)",
        capsys.readouterr().out,
    )


def test_duplicate_detection_uses_one_shuffle(plan_of):
    assert plan_of("duplicate_charges").count("Exchange ") == 1


@pytest.mark.parametrize(
    ("results", "scans"),
    [
        pytest.param(
            lambda costs: catalog.register_views(costs) and [], 0, id="registration"
        ),
        pytest.param(lambda costs: [views.team_cost_share(costs)], 1, id="shares"),
        pytest.param(lambda costs: [summaries.load_checks(costs)], 2, id="load checks"),
        pytest.param(
            lambda costs: catalog.build_all_views(costs).values(), 3, id="exports"
        ),
        pytest.param(
            lambda costs: [digest.build_spend_digest(digest.DigestViews.of(costs))],
            2,
            id="digest",
        ),
        pytest.param(
            lambda costs: [breakdowns.compute_year_over_year_spend(costs)],
            1,
            id="years",
        ),
        pytest.param(
            lambda costs: [
                narrative.build_spend_narrative(narrative.NarrativeViews.of(costs))
            ],
            3,
            id="narrative",
        ),
    ],
)
def test_reports_reuse_cost_table_scans(spark, small_dir, results, scans):
    costs = read_costs(spark, small_dir)
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    for result in results(costs.mapInArrow(count_rows, costs.schema)):
        result.collect()
    assert rows_read.value == scans * costs.count()
