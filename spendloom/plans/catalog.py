"""Register the cost table and its seven views under the names used by SQL users and BI tools."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, greatest, isnull, lit, when

from spendloom.functions.columns import or_zero
from spendloom.functions.money import cents_to_dollars, total_cents
from spendloom.functions.utilization import EFFICIENCY_LABELS
from spendloom.operators import summaries, views
from spendloom.operators.baselines import CRITICAL, WARNING
from spendloom.operators.totals import Totals
from spendloom.plans.concurrency import run_reports_concurrently, run_concurrently
from spendloom.plans.view_statements import build_all_view_ddl
from spendloom.schema import CHARGE_KEY, COST_COLUMNS, RESOURCE_KEY, SERIES_KEY

COST_TABLE = "cost_data"


@dataclass(frozen=True)
class ViewSpec:
    """A view's builder function and the validation rules it must pass before release."""

    build: Callable[[DataFrame], DataFrame]
    columns: tuple[str, ...]
    cost_column: str = "total_cost"
    ratio_column: str | None = None
    covers_all_spend: bool = True
    count_bad_rows: Callable[[], Column] = lambda: lit(0)


def _count_violations(is_valid: Column) -> Column:
    return count("*") - count_if(is_valid)


VIEWS = {
    "VW_DAILY_COST_SUMMARY": ViewSpec(
        views.daily_cost_summary,
        (
            "date",
            *SERIES_KEY,
            "quarter",
            "total_cost",
            "avg_utilization",
            "running_total_cost",
        ),
    ),
    "VW_MONTHLY_COST_TREND": ViewSpec(
        views.monthly_cost_trend,
        ("month_start", "year_month", "quarter", *SERIES_KEY)
        + ("total_cost", "avg_utilization", "prev_month_cost", "mom_pct_change"),
        ratio_column="mom_pct_change",
    ),
    "VW_TEAM_COST_SHARE": ViewSpec(
        views.team_cost_share,
        (*SERIES_KEY, "quarter", "total_cost", "pct_of_quarter_spend"),
        ratio_column="pct_of_quarter_spend",
        count_bad_rows=lambda: _count_violations(
            col("pct_of_quarter_spend").between(0, 100)
        ),
    ),
    "VW_COST_ANOMALIES": ViewSpec(
        views.cost_anomalies,
        (
            *CHARGE_KEY,
            "cost",
            "baseline_mean",
            "anomaly_threshold",
            "z_score",
            "severity",
        ),
        cost_column="cost",
        ratio_column="z_score",
        covers_all_spend=False,
        count_bad_rows=lambda: _count_violations(
            col("severity").isin(WARNING, CRITICAL)
        ),
    ),
    "VW_UTILIZATION_EFFICIENCY": ViewSpec(
        views.utilization_efficiency,
        (
            *RESOURCE_KEY,
            "avg_daily_cost",
            "avg_utilization",
            "total_cost",
            "efficiency_label",
        ),
        count_bad_rows=lambda: _count_violations(
            col("efficiency_label").isin(*EFFICIENCY_LABELS)
        ),
    ),
    "VW_WEEKEND_VS_WEEKDAY": ViewSpec(
        views.weekend_vs_weekday,
        (*SERIES_KEY, "is_weekend", "avg_cost", "total_cost", "record_count"),
        count_bad_rows=lambda: count_if(isnull("is_weekend")),
    ),
    "VW_TOP_EXPENSIVE_DAYS": ViewSpec(
        views.top_expensive_days,
        ("date", "total_daily_spend", "resource_count"),
        cost_column="total_daily_spend",
        covers_all_spend=False,
        count_bad_rows=lambda: greatest(count("*") - 10, lit(0)),
    ),
}


def build_all_views(costs: DataFrame) -> dict[str, DataFrame]:
    """Build all seven views from the current cost data, using three scans in total."""
    daily_totals, (anomalies, efficiency) = run_concurrently(
        costs.sparkSession,
        lambda: Totals.of(costs).stored_by(
            "date", *SERIES_KEY, "quarter", "is_weekend"
        ),
        lambda: views.compute_anomalies_and_efficiency(costs),
    )
    resource_views = {
        "VW_COST_ANOMALIES": views.sort_by_cost_desc(anomalies),
        "VW_UTILIZATION_EFFICIENCY": efficiency,
    }
    return {
        name: (
            resource_views[name] if name in resource_views else spec.build(daily_totals)
        )
        for name, spec in VIEWS.items()
    }


def register_views(costs: DataFrame) -> list[str]:
    """Create or replace temporary views for the cost table and its seven views, and return their names.

    No data is read. Each view reflects whatever is registered as ``cost_data`` at query time.
    """
    spark = costs.sparkSession
    costs.createOrReplaceTempView(COST_TABLE)
    run_concurrently(
        spark,
        *(
            partial(spark.sql, statement)
            for statement in build_all_view_ddl(COST_TABLE)
        ),
    )
    return list_registered_names(spark)


def list_registered_names(spark: SparkSession) -> list[str]:
    """Return the registered cost table and view names, sorted. Case is ignored, as the catalog lowercases names."""
    registered = {
        row.viewName.lower()
        for row in spark.sql(f"SHOW VIEWS LIKE '{COST_TABLE}|vw_*'").collect()
    }
    return sorted(
        (name for name in (COST_TABLE, *VIEWS) if name.lower() in registered),
        key=str.lower,
    )


def describe_registered(spark: SparkSession) -> DataFrame:
    """Return the position and non-null count of every column in each registered object."""

    def profile_columns(name: str) -> DataFrame:
        profile = summaries.profile_column_completeness(spark.table(name))
        return profile.select(
            lit(name).alias("object_name"), "column_name", "position", "filled"
        )

    return run_reports_concurrently(
        spark, list_registered_names(spark), profile_columns
    )


def verify_views(spark: SparkSession) -> DataFrame:
    """Return each view's row count, invalid row count, and whether it reconciles with the cost table.

    Raises ``ValueError`` if an object is missing or has unexpected columns. ``reconciled`` is null for
    views that do not cover all spend.
    """
    expected = {COST_TABLE: COST_COLUMNS} | {
        name: spec.columns for name, spec in VIEWS.items()
    }
    actual = {
        name: tuple(spark.table(name).columns) for name in list_registered_names(spark)
    }
    if mismatched := [
        name for name, columns in expected.items() if actual.get(name) != columns
    ]:
        raise ValueError(
            f"Not registered with the expected columns: {', '.join(mismatched)}."
        )

    def compute_metrics(name: str) -> DataFrame:
        return spark.table(name).agg(
            lit(name).alias("view_name"),
            count("*").alias("row_count"),
            VIEWS[name].count_bad_rows().cast("long").alias("bad_rows"),
            or_zero(total_cents(VIEWS[name].cost_column)).alias("view_cents"),
        )

    metrics = run_reports_concurrently(spark, VIEWS, compute_metrics)
    covers_all_spend = col("view_name").isin(
        [name for name, spec in VIEWS.items() if spec.covers_all_spend]
    )
    return metrics.withColumn(
        "table_cents", or_zero(spark.table(COST_TABLE).agg(total_cents()).scalar())
    ).select(
        "view_name",
        "row_count",
        "bad_rows",
        cents_to_dollars("view_cents").alias("view_cost"),
        cents_to_dollars("table_cents").alias("table_cost"),
        when(covers_all_spend, col("view_cents") == col("table_cents")).alias(
            "reconciled"
        ),
    )
