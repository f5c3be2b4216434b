"""Model tests: compare with brute force where there is an exact answer, otherwise check accuracy on holdout data."""

import math
import random
from collections import defaultdict
from fractions import Fraction
from itertools import pairwise
from statistics import mean

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    desc,
    lit,
    pmod,
    rand,
    when,
    xxhash64,
)

from spendloom.models.calendar_factors import fit_calendar_factors
from spendloom.models.change_points import ChangePointRules, detect_spend_change_points
from spendloom.models.forecast import backtest_forecast
from spendloom.models.outliers import score_outliers
from spendloom.models.plan_fitting import fit_base_rates, fit_team_growth
from spendloom.models.utilization import estimate_utilization
from spendloom.models.weekly_profiles import cluster_weekly_profiles
from spendloom.operators.spending_plan import project_costs
from spendloom.queries.common_sql import (
    CHARGE_KEY,
    RESOURCE,
    SERIES,
    TOTAL,
    WEEKDAY,
    all_not_null,
)
from spendloom.queries.models import forecast_coming_weeks
from spendloom.schema import INPUT_SCHEMAS
from spendloom.sources.inputs import read_costs, read_events, read_factors, read_plan
from tests.builders import (
    NEUTRAL_FACTORS,
    charge,
    make_costs_df,
    day,
    make_df,
    spark_settings,
    write_tables,
)
from tests.comparison import assert_matches_sql, assert_rows, fetch_sql_rows

POSITIVE_CHARGES = f"cost_data WHERE cost > 0 AND {all_not_null(CHARGE_KEY)}"


@pytest.fixture(params=["medium_dir", "awkward_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def error_ratio(df, model_col: str, naive_col: str, actual_col: str) -> float:
    model_error, naive_error = (
        F.sum(F.abs(col(name) - col(actual_col))) for name in (model_col, naive_col)
    )
    sample_count, ratio = df.agg(count(actual_col), model_error / naive_error).first()
    assert sample_count >= 1000
    return ratio


def shuffled(costs):
    return costs.orderBy(rand(3)).repartition(5)


def test_fitting_recovers_growth_and_base_rates_from_projection(spark, tmp_path):
    tables = {
        "base_rates": [("atlas", "Compute", 9_000_000.0)],
        "team_growth": [("atlas", 0.25)],
        "month_factors": [(month, 0.8 + month / 20) for month in range(1, 13)],
        "weekday_factors": [(weekday, 1.2 - weekday / 10) for weekday in range(7)],
    }
    plan = read_plan(spark, write_tables(tmp_path, **tables))
    costs = project_costs(plan).withColumnRenamed("expected_cost", "cost")
    assert fit_team_growth(costs, plan).first()[1:] == pytest.approx((365, 1.25, 1.25))
    assert fit_base_rates(costs, plan).first()[2:] == pytest.approx(
        (9_000_000, 90, 9_000_000)
    )


class TestCalendarFactors:
    @staticmethod
    def assert_totals_agree(result: list, charges: list[tuple]) -> None:
        pdf = pd.DataFrame(charges, columns=["resource", "month", "weekday", "cost"])
        fitted = {(row.kind, row.period): row.fitted_factor for row in result}
        pdf["weight"] = [
            fitted["month", m] * fitted["weekday", w]
            for m, w in zip(pdf.month, pdf.weekday)
        ]
        totals = pdf.groupby("resource")[["cost", "weight"]].transform("sum")
        pdf["fitted"] = pdf.weight * totals.cost / totals.weight
        for kind in ("month", "weekday"):
            periods = pdf.groupby(kind)
            assert list(periods.fitted.sum()) == pytest.approx(
                list(periods.cost.sum()), rel=1e-9
            )
            assert mean(
                fitted[kind, period] for period in periods.groups
            ) == pytest.approx(1)
            for row in (row for row in result if row.kind == kind):
                assert row.record_count == periods.size().get(row.period, 0)
                assert (row.fitted_factor is None) == (row.record_count == 0)

    def test_fitted_totals_match_actual_totals(self, spark, data_dir):
        planned = read_factors(spark, data_dir)
        result = fit_calendar_factors(read_costs(spark, data_dir), planned).collect()
        sql = f"SELECT hash({RESOURCE}), month(date), {WEEKDAY}, cost FROM {POSITIVE_CHARGES}"
        self.assert_totals_agree(result, fetch_sql_rows(data_dir, sql))
        assert [
            row.planned_factor for row in result
        ] == planned.months + planned.weekdays

    @pytest.mark.parametrize(
        "charges",
        [
            [(5.0, 0, "alone")],
            [(1.0, 0, "a"), (3.0, 1, "a"), (700.0, 65, "b"), (2.0, 101, "b")],
            [
                (0.01, 0, "a"),
                (90000.0, 35, "a"),
                (0.02, 36, "a"),
                (4.0, 1, "b"),
                (0.01, 70, "b"),
                (8.0, 35, "b"),
            ],
        ],
        ids=["one charge", "unconnected resources", "extreme ratios"],
    )
    def test_fits_sparse_data(self, spark, empty_dir, charges):
        costs = make_costs_df(
            spark, [charge(cost, date, name=name) for cost, date, name in charges]
        )
        result = fit_calendar_factors(costs, read_factors(spark, empty_dir)).collect()
        self.assert_totals_agree(
            result,
            [(name, day(date).month, date % 7, cost) for cost, date, name in charges],
        )


class TestChangePoints:
    @classmethod
    def segments_by_hand(cls, values: list[Fraction]) -> list[list[Fraction]]:
        def squared_error(segment: list[Fraction]) -> Fraction:
            segment_mean = mean(segment)
            return sum((value - segment_mean) ** 2 for value in segment)

        splits = [
            (squared_error(values[:idx]) + squared_error(values[idx:]), idx)
            for idx in range(4, len(values) - 3)
        ]
        if splits:
            min_error, idx = min(splits)
            before = mean(values[:idx])
            after = mean(values[idx:])
            if (
                min_error < squared_error(values) / 2
                and abs(before - after) > max(abs(before), abs(after)) / 4
            ):
                return cls.segments_by_hand(values[:idx]) + cls.segments_by_hand(
                    values[idx:]
                )
        return [values]

    @pytest.mark.parametrize("folder", ["small_dir", "awkward_dir"])
    def test_change_points_match_brute_force(self, spark, request, any_size, folder):
        data_dir = request.getfixturevalue(folder)
        expected = []
        sql = f"""
            SELECT {RESOURCE}, list(week ORDER BY week), list(cents ORDER BY week)
            FROM (SELECT {RESOURCE}, date_trunc('week', date)::DATE AS week, median(round(cost * 100)) AS cents
                  FROM cost_data WHERE {all_not_null(f"{CHARGE_KEY}, cost")} GROUP BY ALL) GROUP BY ALL"""
        for *resource, weeks, medians in fetch_sql_rows(data_dir, sql):
            for before, after in pairwise(
                self.segments_by_hand([Fraction(cents) / 100 for cents in medians])
            ):
                weeks = weeks[len(before) :]
                expected.append(
                    (*resource, weeks[0], float(mean(before)), float(mean(after)))
                )
        assert expected
        assert_rows(detect_spend_change_points(read_costs(spark, data_dir)), expected)

    def test_ties_and_exact_thresholds_match_brute_force(self):
        rng = random.Random(5)
        sequences = [
            [
                base + level
                for _ in range(4)
                for level in [rng.choice([-4, 0, 3, 4, 8]) * scale] * rng.randint(1, 6)
            ]
            for base, scale in [(0, 1), (0, 10**15 + 1), (12, 1)] * 400
        ]
        for values, boundaries in zip(
            sequences, ChangePointRules().boundaries(sequences), strict=True
        ):
            lengths = [
                len(segment)
                for segment in self.segments_by_hand(list(map(Fraction, values)))
            ]
            assert [end - start for start, end in pairwise(boundaries)] == lengths


class TestForecast:
    @staticmethod
    def backtest(spark, data_dir, transform=lambda costs: costs):
        costs = transform(read_costs(spark, data_dir))
        return backtest_forecast(
            costs, read_factors(spark, data_dir), read_events(spark, data_dir)
        )

    def test_every_active_series_has_valid_daily_forecasts(self, spark, data_dir):
        sql = f"""
            WITH totals AS (
                SELECT date, {SERIES}, {TOTAL} AS actual_cost, max(date) OVER () - 28 AS as_of
                FROM cost_data WHERE {all_not_null(f"date, {SERIES}, cost")} GROUP BY date, {SERIES}
            ), expected AS (
                SELECT as_of + unnest(range(1, 29))::INT AS date, {SERIES}, avg(actual_cost) AS naive_cost
                FROM totals WHERE totals.date BETWEEN as_of - 27 AND as_of GROUP BY {SERIES}, as_of
            )
            SELECT expected.*, actual_cost FROM expected LEFT JOIN totals USING (date, {SERIES})"""
        result = self.backtest(spark, data_dir)
        assert_matches_sql(result.drop("forecast_cost"), data_dir, sql)
        assert all(
            math.isfinite(row.forecast_cost) and row.forecast_cost >= 0
            for row in result.collect()
        )

    def test_outperforms_four_week_mean_baseline(self, spark, medium_dir):
        assert (
            error_ratio(
                self.backtest(spark, medium_dir),
                "forecast_cost",
                "naive_cost",
                "actual_cost",
            )
            < 0.7
        )

    def test_weekly_pattern_ignores_spike_and_applies_planned_event(
        self, spark, tmp_path
    ):
        week = [100.0, 100.0, 100.0, 100.0, 80.0, 20.0, 0.0]
        history = [charge(week[date % 7], date) for date in range(70)] + [
            charge(5000.0, 66)
        ]
        events = [(1, day(77), day(78), "atlas", None, 3.0)]
        data_dir = write_tables(
            tmp_path, cost_data=history, planned_events=events, **NEUTRAL_FACTORS
        )
        assert_rows(
            forecast_coming_weeks(spark, data_dir).select("date", "forecast_cost"),
            [
                (day(date), week[date % 7] * (3 if date in (77, 78) else 1))
                for date in range(70, 98)
            ],
        )

    def test_weekday_without_recent_charges_keeps_its_factor(self, spark, tmp_path):
        history = [
            charge(25.0 if date % 7 == 6 else 100.0, date)
            for date in range(350)
            if date < 70 or date % 7 != 6
        ]
        forecast = forecast_coming_weeks(
            spark, write_tables(tmp_path, cost_data=history, **NEUTRAL_FACTORS)
        )
        assert_rows(
            forecast.where(F.weekday("date") == 6).select("forecast_cost"),
            [(25.0,)] * 4,
        )

    def test_is_independent_of_holdout_costs_and_row_order(self, spark, awkward_dir):
        def perturb_costs(costs):
            is_holdout = col("date") > lit(day(326 - 28))
            return shuffled(
                costs.withColumn(
                    "cost", col("cost") * when(is_holdout, 50).otherwise(1)
                )
            )

        results = (
            self.backtest(spark, awkward_dir),
            self.backtest(spark, awkward_dir, perturb_costs),
        )
        original, perturbed = (
            sorted(result.drop("actual_cost").collect()) for result in results
        )
        assert original == perturbed


class TestUtilizationEstimates:
    def test_estimates_valid_percentage_for_every_unmeasured_or_holdout_day(
        self, spark, data_dir
    ):
        sql = f"""
            SELECT {CHARGE_KEY}, measured,
                   coalesce(avg(known) OVER (PARTITION BY {RESOURCE}), avg(known) OVER (), 50) AS naive
            FROM (SELECT {CHARGE_KEY}, avg(utilization) FILTER (utilization BETWEEN 0 AND 100) AS measured,
                         if(day(date) IN (7, 17, 27), NULL, measured) AS known
                  FROM cost_data WHERE {all_not_null(CHARGE_KEY)} GROUP BY {CHARGE_KEY})
            QUALIFY known IS NULL"""
        result = estimate_utilization(read_costs(spark, data_dir))
        assert_matches_sql(result.drop("estimate"), data_dir, sql)
        assert all(0 <= row.estimate <= 100 for row in result.collect())

    def test_outperforms_mean_baseline(self, spark, medium_dir):
        result = estimate_utilization(read_costs(spark, medium_dir))
        assert error_ratio(result, "estimate", "naive", "measured") < 0.7

    def test_is_independent_of_holdout_readings_and_row_order(self, spark, awkward_dir):
        costs = read_costs(spark, awkward_dir)
        reading = when(F.day("date").isin(7, 17, 27), 3).otherwise(col("utilization"))
        inputs = (costs, shuffled(costs.withColumn("utilization", reading)))
        original, perturbed = (
            sorted(estimate_utilization(df).drop("measured").collect()) for df in inputs
        )
        assert original == perturbed

    def test_defaults_to_50_percent_without_valid_readings(self, spark):
        rows = [charge(None, utilization=None), charge(5.0, 1, utilization=255)]
        result = estimate_utilization(make_costs_df(spark, rows))
        assert_rows(
            result.select("measured", "naive", "estimate"), [(None, 50.0, 50.0)] * 2
        )


class TestWeeklyProfiles:
    @staticmethod
    def spread(
        profiles: dict[tuple, np.ndarray], assignments: dict[tuple, object]
    ) -> float:
        clusters = defaultdict(list)
        for resource, profile in profiles.items():
            clusters[assignments[resource]].append(profile)
        return sum(
            np.var(members, axis=0).sum() * len(members)
            for members in clusters.values()
        )

    def test_clusters_have_lower_inertia_than_weekend_level_split(
        self, spark, medium_dir
    ):
        sql = f"""
            SELECT {RESOURCE}, list(cost ORDER BY weekday)
            FROM (SELECT {RESOURCE}, {WEEKDAY} AS weekday, avg(cost) AS cost FROM {POSITIVE_CHARGES}
                  GROUP BY ALL HAVING count(*) >= 8) GROUP BY ALL HAVING count(*) = 7"""
        profiles = {
            row[:3]: np.array(row[3]) / mean(row[3])
            for row in fetch_sql_rows(medium_dir, sql)
        }
        levels = {
            resource: profile[5:].mean() for resource, profile in profiles.items()
        }
        result = cluster_weekly_profiles(read_costs(spark, medium_dir)).collect()

        assert {row[:3]: row.weekend_level for row in result} == pytest.approx(levels)
        assert {row.cluster for row in result} == {0, 1, 2, 3}
        baseline_inertia = self.spread(
            profiles, {resource: level < 0.8 for resource, level in levels.items()}
        )
        assert (
            self.spread(profiles, {row[:3]: row.cluster for row in result})
            < 0.5 * baseline_inertia
        )

    def test_is_independent_of_row_order_and_partitioning(self, spark, awkward_dir):
        costs = read_costs(spark, awkward_dir)
        original = cluster_weekly_profiles(costs).collect()
        with spark_settings(spark, {"spark.sql.shuffle.partitions": "3"}):
            assert_rows(cluster_weekly_profiles(shuffled(costs)), original)

    def test_clustering_is_scale_invariant(self, spark):
        profiles = {"office": [5, 5, 5, 5, 5, 1, 1], "always on": [1] * 7}
        rows = [
            charge(float(profile[date % 7] * scale), date, team, name=f"vm-{scale}")
            for team, profile in profiles.items()
            for scale in (1, 3, 70)
            for date in range(56)
        ]
        result = cluster_weekly_profiles(
            make_costs_df(
                spark, rows + [charge(1.0, date, "young") for date in range(55)]
            )
        )
        assert_rows(
            result.groupBy("team", "cluster").count(),
            [("office", 0, 3), ("always on", 1, 3)],
        )


class TestOutlierScores:
    def test_every_charge_gets_a_finite_score(self, spark, awkward_dir, any_size):
        costs = read_costs(spark, awkward_dir)
        result = score_outliers(costs, read_events(spark, awkward_dir))
        assert_rows(
            result.select(costs.columns[:6]), costs.select(costs.columns[:6]).collect()
        )
        assert all(0 <= row.outlier_score < math.inf for row in result.collect())

    def test_injected_anomalies_within_normal_cost_range_score_highest(self, spark):
        rng, rows = random.Random(11), {}
        for date in range(364):
            demand = rng.gauss(0, 1)
            is_weekend = date % 7 >= 5
            cost = (
                (100 if is_weekend else 500)
                * math.exp(0.15 * demand)
                * (4 if 200 <= date <= 204 else 1)
            )
            rows[date] = (
                round(cost, 2),
                round((30 if is_weekend else 60) + 8 * demand + rng.gauss(0, 1)),
            )
        rows |= {48: (500.0, None), 100: (500.0, 5), 150: (620.0, 48)}
        costs = make_costs_df(
            spark,
            [
                charge(cost, date, utilization=reading)
                for date, (cost, reading) in rows.items()
            ],
        )
        events = make_df(
            spark,
            [(1, day(200), day(204), None, None, 4.0)],
            INPUT_SCHEMAS["planned_events"],
        )
        top_outliers = (
            score_outliers(costs, events).orderBy(desc("outlier_score")).limit(3)
        )
        assert_rows(
            top_outliers.select("date", "main_factor"),
            [(day(48), "cost"), (day(100), "utilization"), (day(150), "combination")],
        )

    def test_detects_injected_anomalies_among_existing_spikes_and_credits(
        self, spark, medium_dir
    ):
        is_injected = pmod(xxhash64("date", "team", "resource_name"), lit(300)) == 0
        perturbed_cost = col("cost") * when(is_injected, 2).otherwise(1)
        costs = read_costs(spark, medium_dir).withColumn("cost", perturbed_cost)
        scores = score_outliers(costs, read_events(spark, medium_dir))
        flag_rates = dict(
            scores.groupBy(is_injected)
            .agg(avg((col("outlier_score") > 4).cast("int")))
            .collect()
        )
        assert flag_rates[True] > 0.85 and flag_rates[False] < 0.06

    def test_top_outliers_include_injected_anomalies_and_exclude_credits(
        self, spark, medium_dir
    ):
        is_injected = (
            pmod(xxhash64("date", "team", "resource_name"), lit(700)) == 0
        ) & (col("cost") > 0)
        costs = read_costs(spark, medium_dir).withColumn(
            "cost", col("cost") * when(is_injected, 20).otherwise(1)
        )
        scores = score_outliers(costs, read_events(spark, medium_dir))
        injected_count = costs.where(is_injected).count()
        top_outliers = scores.orderBy(desc("outlier_score")).limit(injected_count)
        detected_count, credit_count = top_outliers.agg(
            count_if(is_injected), count_if(col("cost") <= 0)
        ).first()
        assert detected_count > 0.7 * injected_count and credit_count == 0

    def test_scores_credits_zero_costs_and_invalid_readings_by_rarity(self, spark):
        anomalies = {date: (-5.0, 50) for date in range(0, 200, 10)} | {
            1: (0.0, 50),
            2: (75.0, 140),
        }
        values_by_day = dict.fromkeys(range(200), (75.0, 50)) | anomalies
        rows = [
            charge(cost, date, utilization=reading)
            for date, (cost, reading) in values_by_day.items()
        ]
        scores = score_outliers(
            make_costs_df(spark, rows),
            make_df(spark, [], INPUT_SCHEMAS["planned_events"]),
        )
        frequencies = {"credit": 0.1, "zero_cost": 0.005, "invalid_reading": 0.005}
        assert_rows(
            scores.where(col("date") <= day(2)).select("main_factor", "outlier_score"),
            [
                (name, math.sqrt(-2 * math.log(frequency)))
                for name, frequency in frequencies.items()
            ],
        )

    def test_event_does_not_change_expected_cost_of_flat_fee(self, spark):
        costs = make_costs_df(spark, [charge(75.0, date) for date in range(120)])
        events = make_df(
            spark,
            [(1, day(50), day(54), None, None, 3.0)],
            INPUT_SCHEMAS["planned_events"],
        )
        scores = score_outliers(costs, events).collect()
        assert all(
            row.expected_cost == pytest.approx(75) and row.outlier_score < 0.01
            for row in scores
        )
