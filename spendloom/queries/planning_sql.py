"""DuckDB reference queries for :mod:`spendloom.queries.planning`."""

from spendloom.queries.common_sql import (
    CENTS,
    MONTH,
    SERIES,
    TOTAL,
    all_not_null,
    with_calendar_factors,
    with_event_multiplier,
)
from spendloom.queries.views_sql import CALENDAR_COLUMNS

GROWTH = "pow(1 + annual_growth, (date - DATE '2024-01-01') / 365)"
_PLAN_YEAR_FILTER = "date BETWEEN DATE '2024-01-01' AND DATE '2024-12-30'"
_PLAN_DAYS = """(
    SELECT *, DATE '2024-01-01' + unnest(range(365))::INT AS date FROM base_rates JOIN team_growth USING (team)
)"""

PROJECT_COSTS = f"""
SELECT date, {SERIES},
       round(greatest(monthly_cost / 30 * {GROWTH} * month_factor * weekday_factor * event_multiplier, 10) * 100)
           / 100 AS expected_cost,
       {CALENDAR_COLUMNS}
FROM {with_calendar_factors(with_event_multiplier(_PLAN_DAYS))}
"""
_PLANNED_COSTS = f"(SELECT *, expected_cost AS cost FROM ({PROJECT_COSTS}))"

WITH_EVENT_MULTIPLIER = f"SELECT * FROM {with_event_multiplier('cost_data')}"

PLANNED_EVENT_IMPACT = f"""
WITH in_scope AS (
    SELECT event_id, cost, date < start_date AS before
    FROM planned_events e JOIN cost_data c
      ON c.date BETWEEN e.start_date - 28 AND greatest(e.end_date, e.start_date - 1)
    WHERE (e.team IS NULL OR e.team = c.team) AND cost IS NOT NULL
      AND (e.resource_category IS NULL OR e.resource_category = c.resource_category)
)
SELECT event_id, multiplier,
       count(*) FILTER (NOT before) AS event_rows,
       coalesce(sum({CENTS}) FILTER (NOT before), 0) / 100 AS event_cost,
       count(*) FILTER (before) AS baseline_rows,
       coalesce(sum({CENTS}) FILTER (before), 0) / 100 AS baseline_cost,
       CASE WHEN event_rows > 0 AND baseline_cost > 0
            THEN (event_cost / event_rows) / (baseline_cost / baseline_rows) END AS observed_multiplier
FROM planned_events LEFT JOIN in_scope USING (event_id) GROUP BY event_id, multiplier
"""

_YEAR_TO_DATE_FILTER = (
    f"{_PLAN_YEAR_FILTER} AND date <= (SELECT max(date) FROM cost_data)"
)

PLAN_VS_ACTUAL = f"""
SELECT year_month, {SERIES}, coalesce(planned, 0) / 100 AS planned_cost, coalesce(actual, 0) / 100 AS actual_cost,
       (coalesce(actual, 0) - coalesce(planned, 0)) / 100 AS variance,
       (coalesce(actual, 0) - planned) * 100 / planned AS variance_pct
FROM (SELECT {MONTH} AS year_month, {SERIES}, sum({CENTS}) AS planned FROM {_PLANNED_COSTS} WHERE {_YEAR_TO_DATE_FILTER} GROUP BY ALL)
FULL JOIN (
    SELECT {MONTH} AS year_month, {SERIES}, sum({CENTS}) AS actual FROM cost_data WHERE {_YEAR_TO_DATE_FILTER} GROUP BY ALL
) USING (year_month, {SERIES})
"""


def _cumulative_spend_sql(costs: str) -> str:
    return f"""
    SELECT team, date, sum(sum({CENTS})) OVER (PARTITION BY team ORDER BY date) AS spent
    FROM {costs} WHERE {_PLAN_YEAR_FILTER} GROUP BY team, date"""


BUDGET_BURN_DATES = f"""
WITH planned AS ({_cumulative_spend_sql(_PLANNED_COSTS)}), actual AS ({_cumulative_spend_sql("cost_data")}), marks AS (
    SELECT *, unnest([50, 80, 100]) AS threshold_pct FROM (SELECT team, max(spent) AS annual FROM planned GROUP BY team)
)
SELECT *, (planned_date - actual_date)::INT AS days_early
FROM (
    SELECT team, threshold_pct, annual / 100 AS annual_plan,
           (SELECT min(date) FROM planned p
            WHERE p.team = m.team AND spent * 100 >= annual * threshold_pct) AS planned_date,
           (SELECT min(date) FROM actual a
            WHERE a.team = m.team AND spent * 100 >= annual * threshold_pct) AS actual_date
    FROM marks m
)
"""

UNPLANNED_SPEND = f"""
SELECT {SERIES},
       CASE WHEN NOT ({all_not_null(SERIES)}) THEN 'untagged' WHEN suggested_team IS NULL THEN 'unplanned'
            ELSE 'misspelt' END AS reason,
       suggested_team, record_count, total_cost
FROM (
    SELECT *, (
        SELECT min(b.team) FROM base_rates b
        WHERE b.resource_category = s.resource_category
          AND lower(nfc_normalize(trim(b.team, ' '))) = lower(nfc_normalize(trim(s.team, ' ')))
    ) AS suggested_team
    FROM (
        SELECT {SERIES}, count(*) AS record_count, coalesce({TOTAL}, 0) AS total_cost
        FROM cost_data ANTI JOIN base_rates USING ({SERIES}) GROUP BY ALL
    ) s
)
"""

_MONTH_DAYS = f"""(
    SELECT *, last_day(as_of) - unnest(range(day(last_day(as_of))))::INT AS date
    FROM (
        SELECT {SERIES}, as_of, {TOTAL} AS month_to_date
        FROM (SELECT *, max(date) OVER () AS as_of FROM cost_data)
        WHERE last_day(date) = last_day(as_of) AND {all_not_null(f"{SERIES}, cost")} GROUP BY ALL
    )
)"""

MONTH_END_FORECAST = f"""
SELECT {SERIES}, as_of, month_to_date,
       month_to_date * sum(weekday_factor * event_multiplier)
           / sum(weekday_factor * event_multiplier) FILTER (date <= as_of) AS forecast_cost
FROM {with_calendar_factors(with_event_multiplier(_MONTH_DAYS))} GROUP BY {SERIES}, as_of, month_to_date
"""
