"""DuckDB SQL equivalents of the queries in :mod:`spendloom.queries.publishing`."""

from spendloom.queries import views_sql
from spendloom.queries.common_sql import COST_COLUMNS, MONTH, SERIES, TOTAL
from spendloom.queries.updates_sql import UPSERT_COST_UPDATES

_VIEWS = {
    "VW_DAILY_COST_SUMMARY": views_sql.DAILY_COST_SUMMARY,
    "VW_MONTHLY_COST_TREND": views_sql.MONTHLY_COST_TREND,
    "VW_TEAM_COST_SHARE": views_sql.TEAM_COST_SHARE,
    "VW_COST_ANOMALIES": views_sql.COST_ANOMALIES,
    "VW_UTILIZATION_EFFICIENCY": views_sql.UTILIZATION_EFFICIENCY,
    "VW_WEEKEND_VS_WEEKDAY": views_sql.WEEKEND_VS_WEEKDAY,
    "VW_TOP_EXPENSIVE_DAYS": views_sql.TOP_EXPENSIVE_DAYS,
}
_INVALID_ROW_CONDITIONS = {
    "VW_TEAM_COST_SHARE": "(pct_of_quarter_spend BETWEEN 0 AND 100) IS NOT TRUE",
    "VW_WEEKEND_VS_WEEKDAY": "is_weekend IS NULL",
}
_RATIO_COLUMNS = {
    "VW_MONTHLY_COST_TREND": "mom_pct_change",
    "VW_TEAM_COST_SHARE": "pct_of_quarter_spend",
    "VW_COST_ANOMALIES": "z_score",
}

PUBLISH_COSTS = f"""
SELECT {MONTH} AS year_month, count(*) AS record_count,
       count(DISTINCT ({COST_COLUMNS})) AS distinct_rows, {TOTAL} AS total_cost
FROM cost_data GROUP BY ALL
"""

REGISTER_VIEWS = " UNION ALL ".join(f"""
    SELECT '{name}' AS object_name, column_name, (row_number() OVER ())::INT AS position, filled
    FROM (UNPIVOT (SELECT count(COLUMNS(*)) FROM ({sql})) ON COLUMNS(*) INTO NAME column_name VALUE filled)
    """ for name, sql in {"cost_data": "SELECT * FROM cost_data", **_VIEWS}.items())

VIEW_TOTALS = " UNION ALL ".join(f"""
    SELECT '{name}' AS view_name, count(*) AS row_count, count(*) FILTER (bad) AS bad_rows, {TOTAL} AS total
    FROM (
        SELECT COLUMNS('^(cost|total_cost|total_daily_spend)$') AS cost, {_INVALID_ROW_CONDITIONS.get(name, "false")} AS bad
        FROM ({sql})
    )
    """ for name, sql in _VIEWS.items())

EXPORT_VIEWS = f"SELECT view_name, row_count FROM ({VIEW_TOTALS})"

VERIFY_VIEWS = f"""
SELECT view_name, row_count, bad_rows, view_cost, table_cost,
       CASE WHEN view_name NOT IN ('VW_COST_ANOMALIES', 'VW_TOP_EXPENSIVE_DAYS')
            THEN view_cost = table_cost END AS reconciled
FROM (
    SELECT *, coalesce(total, 0) AS view_cost, (SELECT coalesce({TOTAL}, 0) FROM cost_data) AS table_cost
    FROM ({VIEW_TOTALS})
)
"""

_VIEW_METRICS = " UNION ALL ".join(f"""
    SELECT '{name}' AS view_name, count(*) AS row_count, coalesce({TOTAL}, 0) AS total_cost,
           if({name in _RATIO_COLUMNS}, coalesce(sum(round(ratio * 100)::HUGEINT) / 100, 0), NULL) AS derived_total
    FROM (
        SELECT COLUMNS('^(cost|total_cost|total_daily_spend)$') AS cost, {_RATIO_COLUMNS.get(name, 0)} AS ratio FROM ({sql})
    )
    """ for name, sql in _VIEWS.items())

SHARED_COST_CATALOG = f"""
WITH merged AS MATERIALIZED (SELECT {COST_COLUMNS} FROM ({UPSERT_COST_UPDATES}))
SELECT 'before' AS stage, * FROM ({_VIEW_METRICS})
UNION ALL
SELECT 'after', * FROM (WITH cost_data AS (FROM merged) {_VIEW_METRICS})
"""

ARCHIVE_OLD_COSTS = f"""
SELECT if(last_day(date) < (SELECT max(date) - 364 FROM cost_data), 'archive', 'live') AS store,
       {MONTH} AS year_month, {SERIES}, count(*) AS record_count, coalesce({TOTAL}, 0) AS total_cost
FROM cost_data GROUP BY store, year_month, {SERIES}
"""
