"""DuckDB reference queries for :mod:`spendloom.queries.breakdowns`."""

from spendloom.queries.common_sql import (
    CENTS,
    MONTH,
    RESOURCE,
    SERIES,
    TOTAL,
    all_not_null,
    scored_charges_sql,
)
from spendloom.queries.views_sql import UTILIZATION_EFFICIENCY

SPEND_ROLLUP = f"""
SELECT grouping(year_month, {SERIES})::INT AS level, year_month, {SERIES},
       coalesce({TOTAL}, 0) AS total_cost, count(*) AS record_count,
       count(DISTINCT ({RESOURCE})) FILTER (resource_name IS NOT NULL) AS resources
FROM (SELECT *, {MONTH} AS year_month FROM cost_data) GROUP BY CUBE (year_month, {SERIES}) HAVING count(*) > 0
"""

YEAR_OVER_YEAR_SPEND = f"""
WITH quarters AS (
    SELECT year(date)::INT AS year, 'Q' || quarter(date) AS quarter, {SERIES}, sum({CENTS}) AS cents
    FROM cost_data WHERE {all_not_null("date, cost")} GROUP BY 1, 2, 3, 4
)
SELECT q.* EXCLUDE (cents), q.cents / 100 AS total_cost,
       q.cents * 100 / nullif(sum(q.cents) OVER (PARTITION BY q.year, q.quarter), 0) AS share_pct,
       p.cents / 100 AS prior_year_cost, (q.cents - p.cents) * 100 / nullif(p.cents, 0) AS yoy_pct_change
FROM quarters q LEFT JOIN quarters p
  ON p.year = q.year - 1 AND p.quarter = q.quarter AND p.team IS NOT DISTINCT FROM q.team
 AND p.resource_category IS NOT DISTINCT FROM q.resource_category
"""

ROLLING_SPEND = f"""
WITH billed AS (
    SELECT date, {SERIES}, coalesce(sum({CENTS}), 0) AS cents
    FROM cost_data WHERE {all_not_null(f"date, {SERIES}")} GROUP BY ALL
), every_day AS (
    SELECT {SERIES}, min(date) + unnest(range(max(date) - min(date) + 1))::INT AS date
    FROM billed GROUP BY {SERIES}
)
SELECT date, {SERIES}, cents IS NOT NULL AS has_data, coalesce(cents, 0) / 100 AS daily_cost,
       coalesce(sum(cents) OVER (PARTITION BY {SERIES} ORDER BY date ROWS 6 PRECEDING), 0) / 100 AS cost_7d,
       coalesce(sum(cents) OVER (PARTITION BY {SERIES} ORDER BY date ROWS 29 PRECEDING), 0) / 100 AS cost_30d
FROM every_day LEFT JOIN billed USING (date, {SERIES})
"""


def _month_over_month_sql(group_keys: str, required_columns: str) -> str:
    """Return SQL for each group's ``cents`` per month (``first_day``), with the ``previous`` calendar month's total."""
    return f"""
    WITH months AS (
        SELECT struct_pack({group_keys}) AS who, date_trunc('month', date) AS first_day, sum({CENTS}) AS cents
        FROM cost_data WHERE {all_not_null(required_columns)} GROUP BY ALL
    )
    SELECT unnest(coalesce(m.who, p.who)), coalesce(m.first_day, p.next_month) AS first_day, m.cents,
           p.cents AS previous, min(m.first_day) OVER () AS earliest, max(m.first_day) OVER () AS latest
    FROM months m FULL JOIN (SELECT *, first_day + INTERVAL 1 MONTH AS next_month FROM months) p
      ON m.who IS NOT DISTINCT FROM p.who AND m.first_day = p.next_month"""


SPEND_CHANGE_DRIVERS = f"""
SELECT strftime(first_day, '%Y-%m') AS year_month, if(change > 0, 'up', 'down') AS direction,
       (row_number() OVER (PARTITION BY first_day, change > 0 ORDER BY abs(change) DESC, {SERIES}))::INT AS place,
       {SERIES}, coalesce(previous, 0) / 100 AS prev_cost, coalesce(cents, 0) / 100 AS total_cost,
       change / 100 AS cost_change
FROM (SELECT *, coalesce(cents, 0) - coalesce(previous, 0) AS change FROM ({_month_over_month_sql(SERIES, "date, cost")}))
WHERE change <> 0 AND first_day > earliest AND first_day <= latest QUALIFY place <= 5
"""

TEAM_SPEND_BRIDGE = f"""
SELECT team, strftime(first_day, '%Y-%m') AS year_month,
       coalesce(sum(previous), 0) / 100 AS prev_cost,
       coalesce(sum(cents) FILTER (previous IS NULL), 0) / 100 AS new_cost,
       coalesce(sum(previous) FILTER (cents IS NULL), 0) / 100 AS retired_cost,
       coalesce(sum(greatest(cents - previous, 0)), 0) / 100 AS increase,
       coalesce(sum(greatest(previous - cents, 0)), 0) / 100 AS decrease,
       coalesce(sum(cents), 0) / 100 AS total_cost
FROM ({_month_over_month_sql(RESOURCE, "date, team, cost")}) WHERE first_day <= latest GROUP BY ALL
"""

SPEND_CONCENTRATION = f"""
SELECT {RESOURCE}, cents / 100 AS total_cost, row_number() OVER ranking AS place,
       100 * sum(cents) OVER ranking / sum(cents) OVER () AS cumulative_pct
FROM (SELECT {RESOURCE}, sum({CENTS}) AS cents FROM cost_data GROUP BY ALL) WHERE cents > 0
WINDOW ranking AS (ORDER BY cents DESC, {RESOURCE})
"""

TOP_RESOURCES_PER_TEAM = f"""
SELECT team, year_month,
       (row_number() OVER (PARTITION BY team, year_month ORDER BY cents DESC, {RESOURCE}))::INT AS place,
       resource_category, resource_name, cents / 100 AS total_cost,
       cents * 100 / nullif(sum(cents) OVER (PARTITION BY team, year_month), 0) AS share_pct
FROM (
    SELECT {RESOURCE}, {MONTH} AS year_month, sum({CENTS}) AS cents
    FROM cost_data WHERE {all_not_null("date, team, cost")} GROUP BY ALL
) QUALIFY place <= 3
"""

TEAM_SCORECARD = f"""
SELECT charges.*, resources, overprovisioned, overprovisioned_cost
FROM (
    SELECT team, coalesce({TOTAL}, 0) AS total_cost,
           coalesce(sum({CENTS}), 0) * 100 / nullif(sum(sum({CENTS})) OVER (), 0) AS share_pct,
           coalesce(sum({CENTS}) FILTER (is_weekend), 0) / 100 AS weekend_cost,
           count(severity) AS anomalies, count(*) FILTER (severity = 'CRITICAL') AS critical_anomalies,
           coalesce(sum({CENTS}) FILTER (severity IS NOT NULL), 0) / 100 AS anomaly_cost
    FROM {scored_charges_sql()} GROUP BY team
) charges JOIN (
    SELECT team, count(*) AS resources, count(cost) AS overprovisioned,
           coalesce({TOTAL}, 0) AS overprovisioned_cost
    FROM (
        SELECT team, if(efficiency_label = 'Overprovisioned', total_cost, NULL) AS cost
        FROM ({UTILIZATION_EFFICIENCY})
    ) GROUP BY team
) labelled ON charges.team IS NOT DISTINCT FROM labelled.team
"""
