"""Verify that sketches and samples stay within their error bounds relative to exact results."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from itertools import accumulate

import pytest
from pyspark.sql.functions import col, concat, date_from_unix_date, lit, rand

from spendloom.operators import estimates
from spendloom.queries.common_sql import CHARGE_KEY, MONTH, RESOURCE, all_not_null
from spendloom.sources.inputs import read_costs
from tests.builders import charge, make_costs_df
from tests.comparison import assert_rows, fetch_sql_rows


@pytest.fixture(params=["medium_dir", "awkward_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_approx_percentiles_are_within_rank_error(spark, data_dir):
    sql = f"""SELECT {MONTH}, resource_category, list_sort(list(cost)) FROM cost_data
              WHERE {all_not_null("date, cost")} GROUP BY ALL"""
    groups = {
        (month, category): amounts
        for month, category, amounts in fetch_sql_rows(data_dir, sql)
    }
    result = estimates.approx_cost_percentiles(read_costs(spark, data_dir)).collect()
    assert Counter(row[:2] for row in result) == Counter(groups.keys())
    for row in result:
        amounts = groups[row[:2]]
        assert row.charges == len(amounts) and row.p50 <= row.p95 <= row.p99
        for quantile, estimate in ((0.5, row.p50), (0.95, row.p95), (0.99, row.p99)):
            assert estimate in amounts
            assert bisect_left(amounts, estimate) <= (quantile + 0.002) * len(amounts)
            assert bisect_right(amounts, estimate) >= (quantile - 0.002) * len(amounts)


def test_approx_active_resources_are_close_to_exact_counts(spark, data_dir):
    sql = f"""
        SELECT DISTINCT date, resource_category, count(*) OVER today,
               count(DISTINCT ({RESOURCE})) OVER today, count(DISTINCT ({RESOURCE})) OVER lately
        FROM cost_data WHERE {all_not_null(CHARGE_KEY)}
        WINDOW today AS (PARTITION BY resource_category, date),
               lately AS (PARTITION BY resource_category ORDER BY date RANGE INTERVAL 29 DAY PRECEDING)"""
    result = sorted(
        estimates.approx_active_resources(read_costs(spark, data_dir)).collect()
    )
    for actual, expected in zip(
        result, sorted(fetch_sql_rows(data_dir, sql)), strict=True
    ):
        assert actual[:3] == expected[:3]
        assert actual[3:] == pytest.approx(expected[3:], rel=0.05, abs=1)


def test_approx_active_resources_are_accurate_at_high_cardinality(spark):
    costs = spark.range(400_000).select(
        date_from_unix_date((col("id") / 10_000).cast("int")).alias("date"),
        lit("atlas").alias("team"),
        lit("Compute").alias("resource_category"),
        concat(lit("vm-"), "id").alias("resource_name"),
    )
    for index, row in enumerate(
        sorted(estimates.approx_active_resources(costs).collect())
    ):
        assert row[3:] == pytest.approx((10_000, 10_000 * min(index + 1, 30)), rel=0.05)


def test_sample_is_representative_across_cost_and_date_ranges(spark, data_dir):
    sql = f"""SELECT {CHARGE_KEY}, cost, least(1, 1000 * cost / sum(cost) OVER (PARTITION BY resource_category))
              FROM cost_data WHERE cost > 0"""
    population = fetch_sql_rows(data_dir, sql)
    probabilities = {row[:5]: row[5] for row in population}
    input_counts = Counter(row[:5] for row in population)
    sample = estimates.sample_weighted_by_cost(read_costs(spark, data_dir)).collect()
    sample_counts = Counter(row[:5] for row in sample)

    assert sample_counts <= input_counts
    assert all(
        row.probability == pytest.approx(probabilities[row[:5]]) for row in sample
    )
    assert all(
        sample_counts[key] == input_counts[key]
        for key, probability in probabilities.items()
        if probability == 1
    )
    for category in {key[2] for key in input_counts}:
        keys = [key for key in input_counts if key[2] == category]
        total = sum(key[4] * input_counts[key] for key in keys)
        for get_bucket in (lambda key: key[4], lambda key: str(key[0])):
            errors = defaultdict(float)
            for key in keys:
                errors[get_bucket(key)] += key[4] * (
                    sample_counts[key] / probabilities[key] - input_counts[key]
                )
            assert (
                max(map(abs, accumulate(errors[bucket] for bucket in sorted(errors))))
                <= 0.16 * total
            )


def test_sample_depends_on_the_seed_but_not_on_row_order(spark, awkward_dir, any_size):
    costs = read_costs(spark, awkward_dir)
    sample = estimates.sample_weighted_by_cost(costs, size=100).collect()
    assert_rows(
        estimates.sample_weighted_by_cost(
            costs.orderBy(rand(1)).repartition(5), size=100
        ),
        sample,
    )
    assert Counter(
        estimates.sample_weighted_by_cost(costs, size=100, seed=1).collect()
    ) != Counter(sample)


def test_duplicate_charges_are_sampled_separately(spark):
    sample = estimates.sample_weighted_by_cost(
        make_costs_df(spark, [charge(2.5)] * 4000 + [charge(-9.0), charge(None)])
    )
    assert_rows(sample.groupBy("cost", "probability").count(), [(2.5, 0.25, 1000)])
