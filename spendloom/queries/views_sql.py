"""DuckDB SQL equivalents of the queries in :mod:`spendloom.queries.views`."""

from spendloom.queries.common_sql import (
    ANOMALIES,
    CENTS,
    CHARGE_KEY,
    EFFICIENCY_LABEL,
    MEAN,
    MONTH,
    RESOURCE,
    SERIES,
    TOTAL,
    WEEKDAY,
    nearest,
)

DAILY_COST_SUMMARY = f"""
SELECT date, {SERIES}, quarter, {TOTAL} AS total_cost, avg(utilization) AS avg_utilization,
       sum(sum({CENTS})) OVER (PARTITION BY {SERIES} ORDER BY date, quarter) / 100 AS running_total_cost
FROM cost_data GROUP BY date, {SERIES}, quarter
"""


def monthly_trend_sql(cost_table: str) -> str:
    """Build the monthly trend SQL for a cost table or subquery."""
    return f"""
    SELECT month_start, year_month, quarter, {SERIES}, cents / 100 AS total_cost, avg_utilization,
           previous / 100 AS prev_month_cost,
           {nearest("(cents - previous) * 10000", "previous")} / 100 AS mom_pct_change
    FROM (
        SELECT *, lag(cents) OVER (PARTITION BY {SERIES} ORDER BY month_start, quarter) AS previous
        FROM (
            SELECT date_trunc('month', date)::DATE AS month_start, {MONTH} AS year_month, quarter, {SERIES},
                   sum({CENTS}) AS cents, avg(utilization) AS avg_utilization
            FROM {cost_table} GROUP BY ALL
        )
    )"""


MONTHLY_COST_TREND = monthly_trend_sql("cost_data")

TEAM_COST_SHARE = f"""
SELECT {SERIES}, quarter, cents / 100 AS total_cost,
       {nearest("cents * 10000", "whole")} / 100 AS pct_of_quarter_spend
FROM (
    SELECT {SERIES}, quarter, sum({CENTS}) AS cents, sum(sum({CENTS})) OVER (PARTITION BY quarter) AS whole
    FROM cost_data GROUP BY {SERIES}, quarter
)
"""

COST_ANOMALIES = f"""
SELECT {CHARGE_KEY}, cost, baseline_mean,
       round((mean + 2 * sd)::DECIMAL(30, 10), 2)::DOUBLE AS anomaly_threshold,
       round(z::DECIMAL(30, 12), 2)::DOUBLE AS z_score, severity
FROM {ANOMALIES}
JOIN (
    SELECT {SERIES}, {nearest(f"sum({CENTS})", "count(cost)")} / 100 AS baseline_mean
    FROM cost_data GROUP BY ALL
) USING ({SERIES})
ORDER BY cost DESC, {CHARGE_KEY}
"""

UTILIZATION_EFFICIENCY = f"""
SELECT {RESOURCE}, {MEAN} AS avg_daily_cost, avg(utilization) AS avg_utilization, {TOTAL} AS total_cost,
       {EFFICIENCY_LABEL} AS efficiency_label
FROM cost_data GROUP BY {RESOURCE}
"""

WEEKEND_VS_WEEKDAY = f"""
SELECT {SERIES}, is_weekend, {nearest(f"sum({CENTS})", "count(cost)")} / 100 AS avg_cost,
       {TOTAL} AS total_cost, count(*) AS record_count
FROM cost_data GROUP BY ALL
"""

TOP_EXPENSIVE_DAYS = f"""
SELECT date, {TOTAL} AS total_daily_spend, count(*) AS resource_count
FROM cost_data GROUP BY date ORDER BY total_daily_spend DESC, date LIMIT 10
"""

LOAD_CHECKS = f"""
SELECT (SELECT count(*) FROM cost_data) AS raw_records,
       count(*) AS anomalies,
       count(*) FILTER (severity = 'CRITICAL') AS critical_anomalies,
       (SELECT count(*) FROM ({UTILIZATION_EFFICIENCY})
        WHERE efficiency_label = 'Overprovisioned') AS overprovisioned
FROM {ANOMALIES}
"""

TEAM_COST_PROFILE = f"""
SELECT team, min(cost) AS min_cost, round_even(sum({CENTS}) / count(cost), 0) / 100 AS mean_cost,
       max(cost) AS max_cost, coalesce({TOTAL}, 0) AS total_cost
FROM cost_data WHERE team IS NOT NULL GROUP BY team
"""

MONTHLY_TOTAL_SPEND = f"""
SELECT month, coalesce({TOTAL}, 0) AS total_cost FROM cost_data WHERE month IS NOT NULL GROUP BY month
"""

CALENDAR_COLUMNS = f"{WEEKDAY} >= 5 AS is_weekend, month(date)::INT AS month, 'Q' || quarter(date) AS quarter"

WITH_CALENDAR = (
    f"SELECT {CHARGE_KEY}, cost, utilization, {CALENDAR_COLUMNS} FROM cost_data"
)
